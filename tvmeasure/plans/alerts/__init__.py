"""Jobs that generate and send failure alerts, with their SQL definitions."""
