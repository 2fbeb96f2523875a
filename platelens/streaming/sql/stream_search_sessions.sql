WITH requests AS (
    SELECT DISTINCT request_id, visitor_id, timezone('UTC', typed_at) AS typed_at, q
    FROM search_requests
    WHERE visitor_id IS NOT NULL
),
gaps AS (
    SELECT *,
        typed_at > lag(typed_at) OVER (PARTITION BY visitor_id ORDER BY typed_at) + INTERVAL 30 MINUTE
            AS opens
    FROM requests
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY visitor_id ORDER BY typed_at) AS session_no
    FROM gaps
)
SELECT visitor_id, min(typed_at) AS started_at, max(typed_at) AS ended_at, count(*) AS requests,
    last(q ORDER BY typed_at, request_id) FILTER (q <> '') AS final_q
FROM numbered
GROUP BY visitor_id, session_no
