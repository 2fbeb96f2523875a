-- uses: clean_inspections
SELECT DISTINCT ON (premise_id) * EXCLUDE (delivered_at)
FROM clean_inspections
ORDER BY inspection_date DESC, src_seq
