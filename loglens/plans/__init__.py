"""End-to-end pipelines with their writes: ingest, one detection tick, analysis, backfill."""
