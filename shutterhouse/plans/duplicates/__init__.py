"""Duplicate file groups, computed as connected components of the reported duplicate pairs."""
