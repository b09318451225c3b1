"""Readers and writers for source tables, stored results, CSV files, databases and key-value stores."""
