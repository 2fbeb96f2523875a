SELECT first_seq, copies, deliveries, first_delivered, last_delivered
FROM (
    SELECT * EXCLUDE (src_seq, delivered_at),
        min(src_seq) AS first_seq,
        count(*) AS copies,
        count(DISTINCT delivered_at) AS deliveries,
        timezone('UTC', min(delivered_at)) AS first_delivered,
        timezone('UTC', max(delivered_at)) AS last_delivered
    FROM inspection_feed
    GROUP BY ALL
)
WHERE copies > 1
