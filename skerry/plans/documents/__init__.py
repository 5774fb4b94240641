"""Document processing: word counts, file inventories, upload notifications, summaries and entity matching."""
