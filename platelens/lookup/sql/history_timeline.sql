-- uses: page_rows, clicks
SELECT place_key, (line_no + 999) // 1000 AS page_no, count(*)::INT AS line_count,
    string_agg(line, chr(10) ORDER BY line_no) AS timeline
FROM page_rows
GROUP BY place_key, page_no
UNION ALL
SELECT DISTINCT place_key, 1, 0, 'No history found.' FROM clicks ANTI JOIN page_rows USING (place_key)
