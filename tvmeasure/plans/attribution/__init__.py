"""Conversion attribution jobs and their SQL definitions."""
