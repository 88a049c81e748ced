WITH pages AS (
    SELECT doc_id, source, string_split(text, chr(10)) AS lines,
           count(*) OVER (PARTITION BY source) AS site_pages
    FROM documents
), placed AS (
    SELECT doc_id, source, site_pages, unnest(lines) AS line, generate_subscripts(lines, 1) AS place
    FROM pages
), judged AS (
    SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, content) AS n_pages
    FROM (SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) content FROM placed)
), rests AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(line, chr(10) ORDER BY place) AS rest
    FROM judged
    WHERE content = '' OR n_pages < 3 OR n_pages * 50 <= site_pages
    GROUP BY doc_id
)
SELECT doc_id, source, coalesce(len(lines), 0) AS n_lines,
       n_lines - coalesce(n_kept, 0) AS n_dropped,
       if(lines IS NULL, NULL, coalesce(rest, '')) AS text
FROM pages
LEFT JOIN rests USING (doc_id)
