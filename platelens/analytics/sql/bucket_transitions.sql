-- uses: score_history
WITH moves AS (
    SELECT n.snapshot_date, coalesce(o.bucket, 'new') AS from_bucket, n.bucket AS to_bucket,
        count(*) AS premises
    FROM score_history n
    LEFT JOIN score_history o
        ON o.premise_id = n.premise_id AND o.snapshot_date + INTERVAL 1 MONTH = n.snapshot_date
    WHERE n.snapshot_date > DATE '2022-09-01'
    GROUP BY ALL
)
SELECT *, premises / sum(premises) OVER (PARTITION BY snapshot_date, from_bucket) AS share FROM moves
