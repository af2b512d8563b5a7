-- What each CSV file's header lacks, and how many of its records are short or malformed.
WITH used(feed, wanted) AS (
    VALUES
        ('capacity', [
            'hospital_pk', 'collection_week', 'hospital_name', 'address', 'zip', 'fips_code', 'state',
            'geocoded_hospital_address', 'all_adult_hospital_beds_7_day_avg',
            'all_adult_hospital_inpatient_bed_occupied_7_day_avg', 'all_pediatric_inpatient_beds_7_day_avg',
            'all_pediatric_inpatient_bed_occupied_7_day_avg', 'total_icu_beds_7_day_avg', 'icu_beds_used_7_day_avg',
            'inpatient_beds_used_covid_7_day_avg', 'staffed_icu_adult_patients_confirmed_covid_7_day_avg'
        ]),
        ('rating', [
            'Facility ID', 'Hospital Type', 'Hospital Ownership', 'Emergency Services', 'Hospital overall rating'
        ])
), split AS (
    FROM {{csv_cells}}
), files AS (
    SELECT file_id, feed, wanted, coalesce(cells, []) AS names
    FROM csv_files JOIN used USING (feed) JOIN split USING (file_id)
    WHERE row_id IS NULL
)
SELECT *, len(absent_columns) = 0 AND malformed_records = 0 AS parsable
FROM (
    SELECT
        files.file_id, feed,
        len(names)::INTEGER AS header_columns,
        list_sort(list_filter(wanted, lambda name: NOT list_contains(names, name))) AS absent_columns,
        count(row_id) AS records,
        count(row_id) FILTER (len(cells) < len(names)) AS short_records,
        count(row_id) FILTER (cells IS NULL OR len(cells) > len(names)) AS malformed_records
    FROM files LEFT JOIN split ON split.file_id = files.file_id AND row_id IS NOT NULL
    GROUP BY ALL
)
