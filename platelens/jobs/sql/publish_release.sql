-- uses: clean_rows, export_venue_features, upsert_days
SELECT 'inspections' AS output_name, count(*) AS row_count,
    count(DISTINCT premise_id) AS premises, coalesce(sum(critical_cnt), 0)::BIGINT AS critical
FROM clean_rows WHERE is_named
UNION ALL
SELECT 'quarantine', count(*), count(DISTINCT premise_id), coalesce(sum(critical_cnt), 0)::BIGINT
FROM clean_rows WHERE NOT is_named
UNION ALL
SELECT 'days', count(*), count(DISTINCT premise_id), coalesce(sum(critical_cnt), 0)::BIGINT
FROM upsert_days
UNION ALL
SELECT 'venues', count(*), count(*), coalesce(sum(critical), 0)::BIGINT FROM export_venue_features
UNION ALL
SELECT 'metadata', 1, count(*), 0 FROM export_venue_features
