"""Ingestion jobs that validate the four feeds and merge them into the operational tables."""
