"""End-to-end jobs: the ingest run, its halves and variants, and jobs over stored tables."""
