"""Flight punctuality: loading monthly files, the standard view, quality checks and the dashboard."""
