"""Extract records from captured season pages, month payloads, match pages and event documents."""
