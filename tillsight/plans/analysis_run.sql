-- uses: clean_sales, customer_segments, retention_matrix, basket_rules
-- uses: dashboard_datasets, summary_report
WITH totals (job, value_count, total) AS (
    SELECT 'clean_sales', count(total_amount), sum(total_amount)::DOUBLE FROM clean_sales
    UNION ALL SELECT 'customer_segments', count(rfm_total), sum(rfm_total) FROM customer_segments
    UNION ALL
    SELECT 'retention_matrix', count(retention_pct), sum(retention_pct) FROM retention_matrix
    UNION ALL SELECT 'basket_rules', count(lift), sum(lift) FROM basket_rules
    UNION ALL SELECT 'dashboard_datasets', count(value), sum(value) FROM dashboard_datasets
    UNION ALL SELECT 'summary_report', count(total_revenue), sum(total_revenue) FROM summary_report
)
SELECT job, value_count, coalesce(total, 0) AS value_total FROM totals
