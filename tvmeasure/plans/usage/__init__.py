"""App usage jobs, with their SQL definitions."""
