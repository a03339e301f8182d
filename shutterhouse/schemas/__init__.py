"""Schema definitions for the feeds, the operational tables and the warehouse."""
