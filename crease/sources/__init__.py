"""Readers and writers: typed tables, CSV files and ingest with a quarantine."""
