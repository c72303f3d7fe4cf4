"""Readers for landed inputs, and the Parquet tables that the jobs publish."""
