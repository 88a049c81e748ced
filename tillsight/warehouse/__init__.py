"""Star schema loading and standard reports on its raw tables."""
