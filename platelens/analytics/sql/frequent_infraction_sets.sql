-- uses: citations
-- Sets grow one code at a time, and only the frequent ones grow further.
WITH RECURSIVE items AS (
    SELECT dense_rank() OVER (ORDER BY premise_id, visit_date) AS basket, code,
        count(DISTINCT (premise_id, visit_date)) OVER () AS total
    FROM citations
),
grown(basket, total, members) AS (
    SELECT basket, total, [code]
    FROM items
    QUALIFY count(*) OVER (PARTITION BY code) >= greatest(2, total / 250)
    UNION ALL
    SELECT g.basket, g.total, list_append(members, code)
    FROM grown g JOIN items i ON i.basket = g.basket AND code > members[-1]
    QUALIFY count(*) OVER (PARTITION BY members, code) >= greatest(2, g.total / 250)
)
SELECT array_to_string(members, ',') AS codes, len(members)::INT AS set_size, count(*) AS baskets,
    count(*) / total AS support
FROM grown
GROUP BY members, total
