-- The hospital count and center for every choice of map filters that matches any hospital.
SELECT
    state, zip, grouping(emergency_service) = 0 AS emergency_only, count(*) AS hospital_count,
    avg(latitude) AS latitude_avg, avg(longitude) AS longitude_avg
FROM hospitals
WHERE latitude + longitude IS NOT NULL
GROUP BY CUBE (state, zip, emergency_service)
HAVING count(*) > 0
    AND (grouping(state) = 1 OR state IS NOT NULL)
    AND (grouping(zip) = 1 OR zip IS NOT NULL)
    AND (grouping(emergency_service) = 1 OR emergency_service)
