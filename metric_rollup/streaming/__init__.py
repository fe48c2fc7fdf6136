"""Structured Streaming jobs over delivered samples: ingest, hourly rollup, cascade refresh,
latest value and range alerts. Every sink is a keyed, idempotent merge, so replays after a
restart neither lose nor repeat work."""
