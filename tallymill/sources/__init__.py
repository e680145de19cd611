"""Data sources and sinks: source tables, databases, text files and the warehouse."""
