-- The mean usable abundance per layer, sample and entity.
SELECT layer, sample_id, entity_id, avg(abundance) AS amount
FROM measurements
WHERE isfinite(abundance) AND abundance >= 0
GROUP BY ALL
