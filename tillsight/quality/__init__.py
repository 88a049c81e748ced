"""Sales enrichment and cleaning, with data quality audits of the dropped rows."""
