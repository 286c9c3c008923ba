"""Data sources and sinks: declared tables, files, the catalog and history tables."""
