-- uses: clean_rows
WITH days AS (
    SELECT * FROM clean_rows
    WHERE is_identified AND establishment_id <> ''
    QUALIFY row_number() OVER (
        PARTITION BY establishment_id, visit_date ORDER BY inspection_date DESC, src_seq
    ) = 1
),
runs AS (
    SELECT *,
        row_number() OVER (PARTITION BY establishment_id ORDER BY visit_date)
            - row_number() OVER (PARTITION BY establishment_id, premise_id ORDER BY visit_date) AS run
    FROM days
),
spells AS (
    SELECT establishment_id, premise_id, arg_min(name, visit_date) AS name,
        arg_min(address, visit_date) AS address, min(visit_date) AS valid_from, count(*) AS visit_days
    FROM runs
    GROUP BY establishment_id, premise_id, run
)
SELECT establishment_id, (row_number() OVER in_order)::INT AS spell_no, premise_id, name, address,
    valid_from, lead(valid_from) OVER in_order AS valid_to, visit_days
FROM spells
WINDOW in_order AS (PARTITION BY establishment_id ORDER BY valid_from)
