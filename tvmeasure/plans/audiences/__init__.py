"""Audience targeting jobs and their SQL definitions."""
