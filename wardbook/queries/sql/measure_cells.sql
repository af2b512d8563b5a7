-- One row for each measure cell of each capacity row, with its value if it is readable.
SELECT
    row_id, file_id, measure, column_name, cell,
    coalesce(cell, '') IN {{missing_tokens}} AS missing,
    CASE WHEN regexp_full_match(cell, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
        THEN try_cast(trim(cell) AS DECIMAL(18, 6)) END AS amount
FROM (
    SELECT row_id, file_id, unnest([
        {measure: 'adult_beds', column_name: 'all_adult_hospital_beds_7_day_avg',
            cell: all_adult_hospital_beds_7_day_avg},
        {measure: 'adult_bed_occupied', column_name: 'all_adult_hospital_inpatient_bed_occupied_7_day_avg',
            cell: all_adult_hospital_inpatient_bed_occupied_7_day_avg},
        {measure: 'pediatric_beds', column_name: 'all_pediatric_inpatient_beds_7_day_avg',
            cell: all_pediatric_inpatient_beds_7_day_avg},
        {measure: 'pediatric_bed_occupied', column_name: 'all_pediatric_inpatient_bed_occupied_7_day_avg',
            cell: all_pediatric_inpatient_bed_occupied_7_day_avg},
        {measure: 'icu_beds', column_name: 'total_icu_beds_7_day_avg',
            cell: total_icu_beds_7_day_avg},
        {measure: 'icu_bed_occupied', column_name: 'icu_beds_used_7_day_avg',
            cell: icu_beds_used_7_day_avg},
        {measure: 'beds_covid', column_name: 'inpatient_beds_used_covid_7_day_avg',
            cell: inpatient_beds_used_covid_7_day_avg},
        {measure: 'icu_covid', column_name: 'staffed_icu_adult_patients_confirmed_covid_7_day_avg',
            cell: staffed_icu_adult_patients_confirmed_covid_7_day_avg}
    ], recursive := true)
    FROM capacity_feed
)
