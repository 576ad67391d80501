"""Readers and writers: declared-schema tables, delimited text, edge lists,
saved API pages, catalog registration and graph snapshots."""
