-- uses: places, folded_texts
SELECT q, (row_number() OVER (PARTITION BY q ORDER BY recency_no))::INT AS hit_no, place_key,
    inspection_date AS inspected_at
FROM (SELECT DISTINCT q, folded FROM search_requests JOIN folded_texts ON text = q)
JOIN places ON contains(folded_name, folded) OR contains(folded_address, folded)
WHERE folded <> ''
QUALIFY hit_no <= 50
