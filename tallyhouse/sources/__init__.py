"""Data sources and sinks: input tables, delivered files, and tables with atomic commits."""
