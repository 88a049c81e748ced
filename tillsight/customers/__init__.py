"""Customer analytics: scoring, segmentation, lifetime value and changes over time."""
