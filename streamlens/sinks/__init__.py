"""Outputs: text files, message topics, relational tables, key-value hashes
and search indexes.

Overwriting sinks are fed the last value per key first (computed by Spark),
so every write is idempotent and a replayed batch changes nothing.
"""
