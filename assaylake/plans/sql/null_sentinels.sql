-- uses: scan_subject_csv
SELECT * REPLACE (
    nullif(race, 'unknown') AS race, nullif(age, 'NA') AS age, nullif(bmi, 'NA') AS bmi,
    nullif(sspg_level, 'NA') AS sspg_level, nullif(insulin_status, 'Unknown') AS insulin_status
)
FROM scan_subject_csv
