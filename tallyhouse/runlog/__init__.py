"""Run log for models and tests: result document ingestion and monitoring reports."""
