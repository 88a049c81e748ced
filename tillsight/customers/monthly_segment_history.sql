-- uses: segment_snapshots
SELECT snapshot_date, segment, count(*) AS customers,
       coalesce(sum(monetary), 0)::DECIMAL(20, 2) AS monetary
FROM segment_snapshots
GROUP BY ALL
