-- uses: places
WITH texts AS (SELECT place_key, recency_no, unnest([folded_name, folded_address]) AS t FROM places),
sized AS (SELECT *, unnest([1, 2, 3]) AS n FROM texts),
held AS (
    SELECT DISTINCT place_key, recency_no,
        substring(t, unnest(range(1, length(t) - n + 2)), n) AS fragment
    FROM sized
)
SELECT fragment, (row_number() OVER (PARTITION BY fragment ORDER BY recency_no))::INT AS hit_no,
    place_key, count(*) OVER (PARTITION BY fragment) AS matches
FROM held
QUALIFY hit_no <= 50
