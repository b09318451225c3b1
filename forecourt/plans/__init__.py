"""Batch jobs that read from the warehouse, compose operators and write the results."""
