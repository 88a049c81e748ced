-- uses: segment_snapshots
WITH RECURSIVE names (segment) AS (
    VALUES ('Champion'), ('Loyal Customer'), ('Recent Customer'), ('Churn Risk'), ('Average')
), moves AS (
    SELECT a.segment, b.segment AS target,
           count(*) / sum(count(*)) OVER (PARTITION BY a.segment) AS chance
    FROM segment_snapshots AS a
    JOIN segment_snapshots AS b
      ON a.customer_id = b.customer_id AND b.snapshot_date = a.snapshot_date + INTERVAL 1 MONTH
    GROUP BY a.segment, b.segment
), mix (months_ahead, segment, expected) AS (
    SELECT 0, segment, count(*)::DOUBLE
    FROM segment_snapshots
    WHERE snapshot_date = '2024-04-01'
    GROUP BY segment
    UNION ALL
    SELECT months_ahead + 1, coalesce(target, segment), sum(expected * coalesce(chance, 1))
    FROM mix
    LEFT JOIN moves USING (segment)
    WHERE months_ahead < 12
    GROUP BY ALL
)
SELECT months_ahead::INT AS months_ahead, segment, coalesce(expected, 0) AS expected_customers
FROM (FROM range(13) AS months (months_ahead), names)
LEFT JOIN mix USING (months_ahead, segment)
