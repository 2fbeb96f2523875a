-- uses: clean_rows
SELECT date_trunc('week', inspection_date)::TIMESTAMP - to_weeks(weeks_back) AS window_start,
    count(*) AS row_count,
    count(*) FILTER (result = 'CLOSED') AS closed,
    count(*) FILTER (result = 'CONDITIONAL PASS') AS conditional,
    sum(critical_cnt)::BIGINT AS critical
FROM (SELECT *, unnest([0, 1, 2, 3]) AS weeks_back FROM clean_rows)
GROUP BY window_start
