-- The score and bucket for every record that can make a difference. A record is
-- [closures up to 1, conditional passes up to 2, critical count from -20 to 20, recent rows up to 1].
SELECT
    [closed, conditional, critical, recent] AS record,
    greatest(0, least(100, 90 - 40 * closed - 25 * conditional - 5 * critical + 10 * recent))
        AS score,
    CASE
        WHEN closed > 0 OR score < 40 THEN 'avoid for now'
        WHEN conditional > 0 OR score < 70 THEN 'caution'
        ELSE 'safe'
    END AS bucket
FROM range(2) a(closed), range(3) b(conditional), range(-20, 21) c(critical), range(2) d(recent)
