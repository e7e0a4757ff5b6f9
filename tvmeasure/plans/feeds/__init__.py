"""Jobs that ingest and monitor the raw feeds, with their SQL definitions."""
