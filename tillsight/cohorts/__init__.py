"""Cohort analysis: customer retention and activity over time."""
