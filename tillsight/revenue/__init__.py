"""Revenue analytics: dashboard datasets, the summary report, cubes and store trends."""
