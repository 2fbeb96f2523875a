-- uses: places
SELECT place_key, name, address, shown_result, status,
    coalesce(nullif(date_text[:10], ''), '—') AS last_day, detail
FROM places
