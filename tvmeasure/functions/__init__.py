"""Reusable column expressions that define each row-level rule in one place."""
