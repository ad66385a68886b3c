-- uses: clinical_values
WITH members AS (
    SELECT subject_id, measure, clinical_value AS x,
        unnest(['all', 'race', 'sex', 'insulin_status']) AS factor,
        unnest([NULL, race, sex, insulin_status]) AS group_value
    FROM clinical_values
    UNION ALL SELECT NULL, unnest(['age', 'bmi', 'sspg_level']), NULL, 'all', NULL
)
SELECT factor, group_value, measure, count(subject_id) AS n_subjects, count(x) AS n_values, min(x) AS min_value,
    max(x) AS max_value, avg(x) AS mean_value, median(x) AS median_value, stddev_samp(x) AS sd_value
FROM members
GROUP BY ALL
