"""Streaming jobs, with SQL definitions of their final results."""
