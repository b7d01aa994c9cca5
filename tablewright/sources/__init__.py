"""Data sources and sinks: table definitions, CSV files, output directories and shared scratch storage."""
