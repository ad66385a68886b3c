-- Every delivered field that is a number, with its value.
-- uses: subject_fields, matrix_fields
SELECT token, CASE WHEN bare NOT LIKE '%nan' THEN TRY_CAST(replace(bare, '_', '') AS DOUBLE) END AS value
FROM (
    SELECT token, lower(regexp_replace(token, '^[ \t-\r]+|[ \t-\r]+$', '', 'g')) AS bare
    FROM (SELECT unnest(f) AS token FROM subject_fields UNION SELECT unnest(f) FROM matrix_fields)
    WHERE regexp_full_match(token, '[[:ascii:]]*')
)
WHERE regexp_full_match(
    regexp_replace(bare, '[0-9]+(_[0-9]+)*', '0', 'g'), '[+-]?((0|0\.|0\.0|\.0)(e[+-]?0)?|inf|infinity|nan)'
)
