-- The hospitals that have both coordinates, with the mean of those coordinates.
SELECT
    id, name, state, zip, latitude::DOUBLE AS latitude, longitude::DOUBLE AS longitude,
    if(emergency_service, 'Yes', 'No') AS emergency_service_text,
    if(emergency_service, [0, 255, 0], [255, 0, 0]) AS color,
    avg(latitude) OVER () AS latitude_avg,
    avg(longitude) OVER () AS longitude_avg
FROM hospitals
WHERE latitude + longitude IS NOT NULL
