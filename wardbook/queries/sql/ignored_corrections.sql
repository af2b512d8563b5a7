-- The measures in which an accepted row differs from the row that the weekly table ends up with.
FROM (
    SELECT
        row_id,
        unnest([
            'adult_beds', 'adult_bed_occupied', 'pediatric_beds', 'pediatric_bed_occupied',
            'icu_beds', 'icu_bed_occupied', 'beds_covid', 'icu_covid'
        ]) AS measure,
        file_id, hospital_id, collection_week,
        unnest([
            h.adult_beds, h.adult_bed_occupied, h.pediatric_beds, h.pediatric_bed_occupied,
            h.icu_beds, h.icu_bed_occupied, h.beds_covid, h.icu_covid
        ]) AS held_value,
        unnest([
            o.adult_beds, o.adult_bed_occupied, o.pediatric_beds, o.pediatric_bed_occupied,
            o.icu_beds, o.icu_bed_occupied, o.beds_covid, o.icu_covid
        ]) AS offered_value
    FROM {{kept_capacity_rows}} o JOIN {{load_capacity_feed}} h USING (hospital_id, collection_week)
    WHERE accepted
)
WHERE held_value IS DISTINCT FROM offered_value
