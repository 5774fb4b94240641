"""Reading and writing files, catalog tables and relational databases."""
