-- The kept rows of the accepted capacity files, typed and repaired.
SELECT
    row_id, file_id, hospital_id, collection_week,
    adult_beds, adult_bed_occupied, pediatric_beds, pediatric_bed_occupied,
    icu_beds, icu_bed_occupied, beds_covid, icu_covid,
    name, state, address, zip, fips, latitude, longitude
FROM {{kept_capacity_rows}}
WHERE accepted
