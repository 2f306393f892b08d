"""Data sources and sinks: tables, delimited files and the shared scratch directory."""
