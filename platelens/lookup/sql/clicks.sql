-- uses: folded_texts
SELECT DISTINCT request_id, timezone('UTC', clicked_at) AS clicked_at,
    n.folded || '|' || a.folded AS place_key
FROM history_requests
JOIN folded_texts n ON n.text = coalesce(place_name, '')
JOIN folded_texts a ON a.text = coalesce(place_address, '')
