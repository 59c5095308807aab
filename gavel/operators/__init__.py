"""Table-level operators: ingest, matching, merging, deduplication and reports."""
