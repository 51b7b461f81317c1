"""Data sources and sinks: the table store, raw text files, streaming feeds and SQL views."""
