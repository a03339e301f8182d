"""Readers and writers for CSV feeds, dated extracts, the source database and stored tables."""
