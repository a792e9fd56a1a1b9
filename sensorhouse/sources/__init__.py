"""Readers and writers: landing JSON files, stored Parquet tables and exports."""
