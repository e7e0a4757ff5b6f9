"""Models for scoring, segmentation, weighting and forecasting."""
