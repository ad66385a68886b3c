-- uses: delivered_measurements
WITH newest AS (
    SELECT layer, sample_id, abundance, file_id, line_no
    FROM delivered_measurements
    QUALIFY rank() OVER (
        PARTITION BY layer, sample_id ORDER BY exported_at DESC NULLS LAST, file_id DESC, line_no DESC
    ) = 1
), merged AS (
    SELECT * FROM newest
    UNION ALL
    SELECT layer, sample_id, abundance, NULL, NULL FROM measurements ANTI JOIN newest USING (layer, sample_id)
), earlier AS (
    SELECT layer, sample_id, count(*) AS n FROM measurements GROUP BY ALL
)
SELECT layer, sample_id,
    CASE WHEN file_id IS NULL THEN 'kept' WHEN n IS NULL THEN 'inserted' ELSE 'replaced' END AS action,
    coalesce(n, 0) AS n_before, count(*) AS n_after,
    max(abundance) FILTER (isfinite(abundance)) AS max_abundance, file_id, line_no
FROM merged LEFT JOIN earlier USING (layer, sample_id)
GROUP BY ALL
