"""Approximate aggregations using mergeable sketches, where exact results would need a shuffle."""
