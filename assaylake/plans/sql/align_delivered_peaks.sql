-- uses: delivered_annotations
WITH peaks AS (
    SELECT id, is_delivered, split_part(id, '_', 1) AS mode,
        TRY_CAST(split_part(id, '_', 2) AS DECIMAL(24, 6)) AS mass,
        TRY_CAST(split_part(id, '_', 3) AS DECIMAL(24, 6)) AS minutes
    FROM (
        SELECT peak_id AS id, true AS is_delivered FROM delivered_annotations
        UNION SELECT entity_id, false FROM measurements WHERE layer = 'metabolome'
    )
    WHERE regexp_full_match(id, '[^_]+(_[0-9]{1,6}(\.[0-9]{1,6})?){2}') AND mass > 0
)
SELECT d.id AS delivered_peak_id, m.id AS measured_peak_id,
    (d.mass - m.mass)::DOUBLE * 1e6 / m.mass::DOUBLE AS ppm_error, (d.minutes - m.minutes)::DOUBLE AS minutes_shift
FROM peaks d JOIN peaks m USING (mode)
WHERE d.is_delivered AND NOT m.is_delivered AND d.id <> m.id
    AND abs(d.mass - m.mass) * 100000 <= m.mass AND abs(d.minutes - m.minutes) <= 0.25
