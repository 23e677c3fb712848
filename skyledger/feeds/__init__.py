"""Data formats and record-level rules for the weather, station and sensor feeds."""
