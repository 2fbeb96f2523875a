-- Every feed row with its fields parsed; inspection_date is null for a bad date.
WITH trimmed AS (
    SELECT *,
        trim(inspection_date, ' ') AS d,
        regexp_extract(
            d,
            '^(\d{4}-\d\d-\d\d)(?:[T ]((?:[01]\d|2[0-3]):[0-5]\d)(:[0-5]\d(?:\.\d{1,6})?)?'
                || '(?:Z|([+-])(\d\d):([0-5]\d))?)?$',
            ['day', 'clock', 'seconds', 'sign', 'hours', 'minutes']
        ) AS iso,
        list_transform(
            [establishment_name, establishment_address],
            lambda t: regexp_replace(
                t, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'
            )
        ) AS stripped,
        list_transform(
            [critical_infractions, noncritical_infractions, latitude, longitude],
            lambda t: CASE
                WHEN regexp_full_match(t, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                    AND abs(try_cast(t AS DOUBLE)) < 1e15
                THEN try_cast(t AS DOUBLE)
            END
        ) AS numbers
    FROM inspection_feed
),
on_the_clock AS (
    SELECT *,
        coalesce(try_cast(iso.hours AS INT) * 60 + try_cast(iso.minutes AS INT), 0) AS shift,
        CASE
            WHEN regexp_full_match(d, '\d\d?/\d\d?/\d{4}') THEN try_strptime(d, '%m/%d/%Y')
            WHEN regexp_full_match(d, '\d{4}/\d\d?/\d\d?') THEN try_strptime(d, '%Y/%m/%d')
            WHEN iso.day <> '' AND shift <= 18 * 60 THEN try_cast(
                iso.day || ' ' || coalesce(nullif(iso.clock, ''), '00:00')
                    || coalesce(nullif(iso.seconds, ''), ':00')
                AS TIMESTAMP
            )
        END AS local_time
    FROM trimmed
)
SELECT
    src_seq,
    timezone('UTC', delivered_at) AS delivered_at,
    establishment_id,
    sha1(lower(coalesce(stripped[1], 'nan') || '|' || coalesce(stripped[2], 'nan')))[:16]
        AS premise_id,
    establishment_name AS name,
    establishment_address AS address,
    coalesce(stripped[1], '') AS stripped_name,
    coalesce(stripped[2], '') AS stripped_address,
    inspection_date AS date_text,
    CASE WHEN year(local_time) BETWEEN 1678 AND 2261
        THEN local_time - to_minutes(CASE iso.sign WHEN '-' THEN -shift ELSE shift END)
    END AS inspection_date,
    outcome,
    CASE
        WHEN lower(outcome) LIKE '%conditional%' THEN 'CONDITIONAL PASS'
        WHEN lower(outcome) LIKE '%closed%' THEN 'CLOSED'
        WHEN lower(outcome) LIKE '%pass%' THEN 'PASS'
        WHEN lower(outcome) LIKE '%fail%' THEN 'CLOSED'
        ELSE upper(coalesce(outcome, ''))
    END AS result,
    CASE
        WHEN lower(outcome) LIKE '%pass%' THEN 'ok'
        WHEN lower(outcome) LIKE '%cond%' THEN 'warn'
        WHEN regexp_matches(lower(outcome), 'fail|closed|hazard') THEN 'bad'
        ELSE 'none'
    END AS status,
    infraction_details AS violation,
    action,
    severity,
    infraction_code AS code,
    critical_infractions AS critical_text,
    noncritical_infractions AS noncritical_text,
    numbers[1] AS critical_number,
    numbers[2] AS noncritical_number,
    coalesce(trunc(numbers[1]), 0)::BIGINT AS critical_cnt,
    coalesce(trunc(numbers[2]), 0)::BIGINT AS noncritical_cnt,
    CASE WHEN numbers[4] IS NOT NULL THEN numbers[3] END AS lat,
    CASE WHEN numbers[3] IS NOT NULL THEN numbers[4] END AS lon
FROM on_the_clock
