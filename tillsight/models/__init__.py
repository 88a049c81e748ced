"""Machine learning alternatives to the fixed rules, each evaluated on a holdout period."""
