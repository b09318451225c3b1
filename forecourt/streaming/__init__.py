"""Structured Streaming jobs that incrementally update keyed tables.

The jobs use no watermarks, because counters can arrive weeks late and must still be included. They keep no
executor state: each micro-batch is reduced to one row per key and compared with the stored rows for those keys.
Every job can be stopped at any point and restarted from its checkpoint without losing or duplicating rows.
"""
