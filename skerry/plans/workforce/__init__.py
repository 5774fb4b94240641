"""Headcount, salary and manager reports over the employee database."""
