"""Retail customer analytics on Spark: segments, lifetime value, retention and basket analysis."""

from tillsight.session import build_session
from tillsight.sources.star import Star

__all__ = ["Star", "build_session"]
