-- uses: clean_lines
WITH activity AS (
    SELECT customer_id, count(DISTINCT date_trunc('month', order_date))::INT AS active_months
    FROM clean_lines
    GROUP BY customer_id
), scale AS (
    SELECT min(active_months) AS low, max(active_months) - low AS width,
           [round(5 * edge) FOR edge IN quantile_cont(active_months, [0, .2, .4, .6, .8, 1])]
               AS edges
    FROM activity
)
SELECT customer_id, active_months,
       if(list_unique(edges) = 6, 'quantile', 'equal_width') AS method,
       CASE WHEN list_unique(edges) = 6
                THEN 1 + len([edge FOR edge IN edges[2:5] IF edge < 5 * active_months])
            WHEN width = 0 THEN 3
            ELSE greatest(1, (5 * (active_months - low) + width - 1) // width) END::INT AS bin
FROM activity, scale
