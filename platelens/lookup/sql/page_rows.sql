-- uses: typed_rows, folded_texts
SELECT typed_rows.*,
    n.folded AS folded_name,
    a.folded AS folded_address,
    n.folded || '|' || a.folded AS place_key,
    concat_ws(
        ' — ',
        'Code: ' || nullif(code, ''), nullif(violation, ''), nullif(action, ''), nullif(severity, '')
    ) AS detail,
    coalesce(nullif(outcome, ''), '—') AS shown_result,
    concat_ws(' — ', '• ' || coalesce(date_text[:10], ''), shown_result, nullif(detail, '')) AS line,
    row_number() OVER (PARTITION BY place_key ORDER BY inspection_date DESC NULLS LAST, src_seq)
        AS line_no,
    count(*) OVER (PARTITION BY place_key) AS row_count
FROM typed_rows
JOIN folded_texts n ON n.text = name
JOIN folded_texts a ON a.text = address
WHERE name <> '' AND address <> ''
