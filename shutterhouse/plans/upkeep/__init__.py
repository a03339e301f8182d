"""Operational table maintenance: purging, account deletion, defaults, tag merging and export."""
