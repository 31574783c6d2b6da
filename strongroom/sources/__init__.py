"""Data sources and sinks: stored tables, the Spark catalog, files and scratch space."""
