"""Tests for the tvmeasure library."""
