"""Data sources and sinks: tables, text files, topics, the data lake and search indexes."""
