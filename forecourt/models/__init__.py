"""Spark ML models: boosted trees, a two-stage forecast built on them, and a language detector."""
