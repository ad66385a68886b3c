SELECT layer, entity_id, count(*) AS n_rows, count(x) AS n_finite,
    count(DISTINCT sample_id) FILTER (x > 0) AS n_detected, n_detected / any_value(n_assays) AS detection_rate,
    min(x) AS min_abundance, max(x) AS max_abundance, avg(x) AS mean_abundance, stddev_samp(x) AS sd_abundance
FROM (SELECT *, CASE WHEN isfinite(abundance) THEN abundance END AS x FROM measurements)
JOIN (SELECT layer, count(DISTINCT sample_id) AS n_assays FROM measurements GROUP BY layer) USING (layer)
GROUP BY layer, entity_id
