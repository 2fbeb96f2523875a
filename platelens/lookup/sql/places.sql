-- uses: page_rows
SELECT *, row_number() OVER (ORDER BY inspection_date DESC NULLS LAST, src_seq) AS recency_no
FROM page_rows
WHERE line_no = 1
