SELECT layer, entity_id, count(control) AS n_control, count(study) AS n_study,
    CASE WHEN avg(control) > 0 THEN stddev_samp(control) / avg(control) END AS control_cv,
    CASE WHEN avg(study) > 0 THEN stddev_samp(study) / avg(study) END AS study_cv,
    control_cv <= 0.3 AS reliable
FROM (
    SELECT layer, entity_id,
        CASE WHEN isfinite(abundance) AND sample_id = 'QCPOOL-00' THEN abundance END AS control,
        CASE WHEN isfinite(abundance) AND sample_id <> 'QCPOOL-00' THEN abundance END AS study
    FROM measurements
)
GROUP BY layer, entity_id
