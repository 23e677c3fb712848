"""Data sources and sinks: tables, topics, landing directories and files."""
