"""Streaming loads. Each function takes streaming DataFrames and returns the started query."""
