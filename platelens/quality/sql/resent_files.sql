SELECT file_id, source_id, timezone('UTC', f.landed_at) AS landed_at,
    first_value(file_id) OVER copies AS first_file_id,
    timezone('UTC', first_value(f.landed_at) OVER copies) AS first_landed_at
FROM feed_files f
WHERE file_text <> ''
WINDOW copies AS (PARTITION BY source_id, file_text ORDER BY f.landed_at, file_id)
QUALIFY file_id <> first_file_id
