"""Default dates and thresholds for jobs."""

from datetime import date

# Reference date for recency. Not used as a filter unless a job documents otherwise.
RUN_DATE = date(2024, 4, 1)

# Run date after the following quarter's point-of-sale feed has been merged.
REFRESH_DATE = date(2024, 7, 1)

# Inclusive training cutoff, leaving a 90-day test period before the run date.
MODEL_CUTOFF = date(2024, 1, 1)

# Minimum itemset support (fraction of baskets) and minimum association rule lift.
MIN_SUPPORT = 0.2
MIN_LIFT = 1.0

# Lower support threshold to include long-tail products, and a minimum basket count to limit noise.
LONG_TAIL_SUPPORT = 0.002
LONG_TAIL_COUNT = 10
