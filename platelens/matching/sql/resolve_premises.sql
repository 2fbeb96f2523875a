-- uses: clean_rows, page_rows, ratings
WITH RECURSIVE taken AS (
    SELECT c.*, place_key FROM clean_rows c JOIN page_rows USING (src_seq) WHERE is_identified
),
tokens AS (
    SELECT premise_id, 'place' AS kind, place_key AS token FROM taken
    UNION SELECT premise_id, 'licence', establishment_id FROM taken WHERE establishment_id <> ''
),
links AS MATERIALIZED (
    SELECT DISTINCT a.premise_id, b.premise_id AS other_id FROM tokens a JOIN tokens b USING (kind, token)
),
reached(premise_id, origin) AS (
    SELECT premise_id, premise_id FROM links
    UNION
    SELECT other_id, origin FROM reached JOIN links USING (premise_id)
),
members AS (SELECT premise_id, min(origin) AS entity_id FROM reached GROUP BY premise_id),
entities AS (
    SELECT entity_id, count(DISTINCT premise_id) AS entity_size,
        count(*) FILTER (is_recent AND result = 'CLOSED') AS closed,
        count(*) FILTER (is_recent AND result = 'CONDITIONAL PASS') AS conditional,
        sum(is_recent::INT * critical_cnt)::BIGINT AS critical,
        max(is_recent::INT) AS any_recent
    FROM members JOIN taken USING (premise_id)
    GROUP BY entity_id
)
SELECT premise_id, entity_id, entity_size, score AS entity_score, bucket AS entity_bucket
FROM members
JOIN entities USING (entity_id)
JOIN ratings ON record
    = [least(closed, 1), least(conditional, 2), greatest(-20, least(critical, 20)), any_recent]
