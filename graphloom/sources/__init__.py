"""Readers and writers: raw extracts, mapping documents and stored graph snapshots."""
