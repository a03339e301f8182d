"""Data quality checks to run on feeds and extracts before loading."""
