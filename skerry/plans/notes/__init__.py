"""Ingestion, cleaning, sentiment scoring and classification of short labelled notes."""
