"""Whole jobs composed from the operators: daily reports, scrubbing, ingestion, merges."""
