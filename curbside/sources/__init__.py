"""Data sources and side-output sinks: datasets, input text files and message topics."""
