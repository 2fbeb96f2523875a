WITH delivered AS (
    SELECT timezone('UTC', delivered_at)::DATE AS day FROM inspection_feed
),
calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS delivery_date
    FROM delivered
),
days AS (
    SELECT delivery_date, count(day) AS row_count
    FROM calendar
    LEFT JOIN delivered ON day = delivery_date
    GROUP BY delivery_date
)
SELECT today.delivery_date, today.row_count, avg(earlier.row_count) AS usual_rows,
    CASE
        WHEN today.row_count = 0 THEN 'missing'
        WHEN today.row_count < usual_rows / 2 THEN 'low'
        WHEN today.row_count > usual_rows * 2 THEN 'high'
        ELSE 'usual'
    END AS volume
FROM days today
LEFT JOIN days earlier ON today.delivery_date - earlier.delivery_date IN (7, 14, 21, 28)
GROUP BY today.delivery_date, today.row_count
