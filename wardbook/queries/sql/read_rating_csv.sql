-- The used cells of every rating CSV record.
SELECT
    row_id, file_id,
    cells[list_position(names, 'Facility ID')] AS facility_id,
    cells[list_position(names, 'Hospital Type')] AS hospital_type,
    cells[list_position(names, 'Hospital Ownership')] AS hospital_ownership,
    cells[list_position(names, 'Emergency Services')] AS emergency_services,
    cells[list_position(names, 'Hospital overall rating')] AS hospital_overall_rating,
    cells IS NULL OR len(cells) > len(names) AS malformed
FROM {{csv_rows}} JOIN csv_files USING (file_id)
WHERE feed = 'rating'
