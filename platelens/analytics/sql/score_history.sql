-- uses: clean_rows, ratings
WITH seen AS (
    SELECT *, inspection_date >= snapshot - INTERVAL 1 YEAR AS recent
    FROM generate_series(TIMESTAMP '2022-09-01', TIMESTAMP '2025-08-01', INTERVAL 1 MONTH) s(snapshot)
    JOIN clean_rows ON inspection_date < snapshot
),
counted AS (
    SELECT premise_id, snapshot::DATE AS snapshot_date,
        count(*) FILTER (recent AND result = 'CLOSED') AS closed,
        count(*) FILTER (recent AND result = 'CONDITIONAL PASS') AS conditional,
        sum(recent::INT * critical_cnt)::BIGINT AS critical,
        max(recent::INT) AS any_recent
    FROM seen
    GROUP BY premise_id, snapshot
)
SELECT premise_id, snapshot_date, closed, conditional, critical, score, bucket
FROM counted
JOIN ratings ON record
    = [least(closed, 1), least(conditional, 2), greatest(-20, least(critical, 20)), any_recent]
