-- Every name, address and search with its folded form. DuckDB has no NFKD, so besides accents this
-- covers only wide digits, special spaces and three symbols.
WITH texts(text) AS (
    SELECT unnest([establishment_name, establishment_address]) FROM inspection_feed
    UNION SELECT unnest([place_name, place_address]) FROM history_requests
    UNION SELECT q FROM search_requests
    UNION SELECT ''
),
unaccented AS (
    SELECT text,
        translate(strip_accents(lower(text)), '０１２３４５６７８９' || chr(160) || chr(12288), '0123456789  ')
            AS plain
    FROM texts
    WHERE text IS NOT NULL
)
SELECT text, replace(replace(replace(plain, '™', 'TM'), '№', 'No'), 'ﬁ', 'fi') AS folded
FROM unaccented
