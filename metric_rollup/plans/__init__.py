"""Scheduled tasks over the stores and runnable jobs (session + tables folder -> DataFrame),
with the DuckDB reference SQL the tests hold them to."""
