"""Readers, parsers and writers: data folders, raw line folders, CSV/TSV and named tables."""
