"""End-to-end jobs: each reads its input tables from a data folder and
returns the DataFrame it produces (or writes, for the jobs with sinks)."""
