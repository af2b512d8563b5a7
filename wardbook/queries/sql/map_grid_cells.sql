-- Hospitals and the COVID beds of 2022-12-02 on three grids.
SELECT
    cells_per_degree,
    floor(latitude * cells_per_degree)::INTEGER AS cell_row,
    floor(longitude * cells_per_degree)::INTEGER AS cell_column,
    count(*) AS hospital_count, count(*) FILTER (emergency_service) AS emergency_count,
    avg(latitude) AS latitude_avg, avg(longitude) AS longitude_avg, sum(beds_covid)::DOUBLE AS covid_beds
FROM (SELECT *, unnest([1, 4, 16]) AS cells_per_degree FROM hospitals) h
LEFT JOIN weekly_beds ON hospital_id = h.id AND collection_week = DATE '2022-12-02'
WHERE latitude + longitude IS NOT NULL
GROUP BY ALL
