"""End-to-end pipelines: model builds and tests, the nightly run, backfills and mart refreshes."""
