"""Readers: declared-schema table scans and the feed-snapshot parser."""
