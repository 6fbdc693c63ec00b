"""Structured Streaming forms of the jobs: keyed state, timers, watermarks
and restartable, exactly-once file outputs."""
