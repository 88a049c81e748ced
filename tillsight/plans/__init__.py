"""End-to-end pipelines for warehouse reporting and customer analysis."""
