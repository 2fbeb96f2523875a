-- uses: visit_gaps
SELECT result, next_result, count(*) AS visits,
    count(*) / sum(count(*)) OVER (PARTITION BY result) AS share,
    avg(gap) AS mean_gap_days, max(gap) AS max_gap_days
FROM visit_gaps
GROUP BY result, next_result
