"""Identity resolution jobs, with their SQL definitions."""
