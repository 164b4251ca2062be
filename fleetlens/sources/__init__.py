"""Readers and writers: declared-schema table scans, feeds, archives and sinks."""
