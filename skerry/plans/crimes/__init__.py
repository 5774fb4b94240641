"""Crime incidents, partitioned by month and clustered by type so that lookups scan little data."""
