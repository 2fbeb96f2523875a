-- uses: places, result_cards
SELECT (row_number() OVER (ORDER BY recency_no))::INT AS hit_no, c.*
FROM result_cards c
JOIN places p ON p.place_key = c.place_key
WHERE contains(folded_name, 'ar') OR contains(folded_address, 'ar')
QUALIFY hit_no <= 50
