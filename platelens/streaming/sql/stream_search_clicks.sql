SELECT c.request_id, s.request_id AS search_id, q, timezone('UTC', typed_at) AS typed_at
FROM history_requests c
LEFT JOIN search_requests s
    ON s.visitor_id = c.visitor_id
    AND q <> ''
    AND s.typed_at BETWEEN clicked_at - INTERVAL 10 MINUTE AND clicked_at
QUALIFY row_number() OVER (PARTITION BY c.request_id ORDER BY s.typed_at DESC, s.request_id DESC) = 1
