-- uses: typed_rows
SELECT src_seq, 'bad_date' AS fault FROM typed_rows WHERE inspection_date IS NULL
UNION ALL
SELECT src_seq, 'future_date' FROM typed_rows WHERE inspection_date > TIMESTAMP '2025-08-29 12:00:00'
UNION ALL
SELECT src_seq, 'no_name' FROM typed_rows WHERE stripped_name = ''
UNION ALL
SELECT src_seq, 'no_address' FROM typed_rows WHERE stripped_address = ''
UNION ALL
SELECT src_seq, 'unknown_result' FROM typed_rows
WHERE NOT regexp_matches(lower(coalesce(outcome, '')), 'conditional|closed|pass|fail')
UNION ALL
SELECT src_seq, 'bad_count' FROM typed_rows
WHERE (critical_text <> '' AND critical_number IS DISTINCT FROM abs(critical_cnt))
    OR (noncritical_text <> '' AND noncritical_number IS DISTINCT FROM abs(noncritical_cnt))
UNION ALL
SELECT src_seq, 'no_point' FROM typed_rows WHERE lat IS NULL
