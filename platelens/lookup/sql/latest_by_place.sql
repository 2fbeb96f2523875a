-- uses: places
SELECT place_key, name, address, outcome AS result, inspection_date AS inspected_at, src_seq,
    row_count, recency_no
FROM places
