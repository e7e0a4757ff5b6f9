"""Reporting jobs for sold deals, with their SQL definitions."""
