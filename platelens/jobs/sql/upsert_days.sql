-- uses: one_per_day
SELECT * FROM one_per_day
UNION ALL BY NAME
SELECT * FROM stored_days ANTI JOIN one_per_day USING (premise_id, inspection_date)
