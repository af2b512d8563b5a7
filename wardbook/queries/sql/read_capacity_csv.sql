-- The used cells of every capacity CSV record.
SELECT
    row_id, file_id,
    cells[list_position(names, 'hospital_pk')] AS hospital_pk,
    cells[list_position(names, 'collection_week')] AS collection_week,
    cells[list_position(names, 'hospital_name')] AS hospital_name,
    cells[list_position(names, 'state')] AS state,
    cells[list_position(names, 'address')] AS address,
    cells[list_position(names, 'zip')] AS zip,
    cells[list_position(names, 'fips_code')] AS fips_code,
    cells[list_position(names, 'geocoded_hospital_address')] AS geocoded_hospital_address,
    cells[list_position(names, 'all_adult_hospital_beds_7_day_avg')] AS all_adult_hospital_beds_7_day_avg,
    cells[list_position(names, 'all_adult_hospital_inpatient_bed_occupied_7_day_avg')]
        AS all_adult_hospital_inpatient_bed_occupied_7_day_avg,
    cells[list_position(names, 'all_pediatric_inpatient_beds_7_day_avg')]
        AS all_pediatric_inpatient_beds_7_day_avg,
    cells[list_position(names, 'all_pediatric_inpatient_bed_occupied_7_day_avg')]
        AS all_pediatric_inpatient_bed_occupied_7_day_avg,
    cells[list_position(names, 'total_icu_beds_7_day_avg')] AS total_icu_beds_7_day_avg,
    cells[list_position(names, 'icu_beds_used_7_day_avg')] AS icu_beds_used_7_day_avg,
    cells[list_position(names, 'inpatient_beds_used_covid_7_day_avg')] AS inpatient_beds_used_covid_7_day_avg,
    cells[list_position(names, 'staffed_icu_adult_patients_confirmed_covid_7_day_avg')]
        AS staffed_icu_adult_patients_confirmed_covid_7_day_avg,
    cells IS NULL OR len(cells) > len(names) AS malformed
FROM {{csv_rows}} JOIN csv_files USING (file_id)
WHERE feed = 'capacity'
