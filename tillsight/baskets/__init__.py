"""Market basket analysis: association rules, co-purchases, sequences and cross-sell offers."""
