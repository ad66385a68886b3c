-- uses: levels
WITH scored AS (
    SELECT sample_id, entity_id AS peak_id, stddev_samp(level) OVER peak AS sd, (level - avg(level) OVER peak) / sd AS z
    FROM levels
    WHERE layer = 'metabolome'
    WINDOW peak AS (PARTITION BY entity_id)
    QUALIFY sd >= 1e-9
)
SELECT sample_id, pathway, count(*) AS n_peaks, avg(z) AS score
FROM scored JOIN (SELECT DISTINCT peak_id, pathway FROM annotations WHERE pathway <> '') USING (peak_id)
GROUP BY ALL
