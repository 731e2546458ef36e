"""Readers and writers: landed poll bodies, the legacy CSV archive, HTML map pages, exports."""
