SELECT layer, sample_id,
    row_number() OVER (PARTITION BY layer, sample_id ORDER BY highest DESC, entity_id)::INT AS position,
    entity_id, highest AS abundance
FROM (
    SELECT layer, sample_id, entity_id, max(abundance) AS highest
    FROM measurements
    WHERE isfinite(abundance)
    GROUP BY ALL
)
QUALIFY position <= 10
