"""Incremental updates to stored tables from the feeds, without a full recompute."""
