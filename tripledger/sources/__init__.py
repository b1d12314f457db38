"""Data sources and sinks: input directories, text files and catalog tables."""
