"""Data sources and sinks: exports, the store, log files and databases."""
