-- uses: clean_rows
SELECT DISTINCT premise_id, visit_date, code FROM clean_rows WHERE is_identified AND code <> ''
