"""Raw CSV exports: typed ingestion, type inference and round trips."""
