"""The ingestion job: run options, selection filters, and the seasons, matches and events steps."""
