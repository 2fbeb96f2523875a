-- uses: inspection_visits
SELECT period, count(*) AS visits, count(DISTINCT premise_id) AS premises,
    count(*) FILTER (result = 'PASS') AS passed,
    count(*) FILTER (result = 'CONDITIONAL PASS') AS conditional,
    count(*) FILTER (result = 'CLOSED') AS closed,
    sum(critical)::BIGINT AS critical,
    (conditional + closed) / visits AS failure_rate
FROM (
    SELECT *, unnest([strftime(visit_date, '%Y-%m'), strftime(visit_date, '%Y'), 'all']) AS period
    FROM inspection_visits
)
GROUP BY period
