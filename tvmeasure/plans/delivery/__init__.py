"""Ad delivery, reach and frequency jobs and their SQL definitions."""
