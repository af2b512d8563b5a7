-- Every capacity row with its id, week, place and point read.
WITH point AS (
    SELECT *, regexp_extract(
        geocoded_hospital_address, '^POINT \(([+-]?[0-9]+\.[0-9]+)[ \t\n\r\f\v]+([+-]?[0-9]+\.[0-9]+)\)', ['lon', 'lat']
    ) AS given
    FROM capacity_feed
)
SELECT
    row_id, file_id, hospital_pk,
    CASE WHEN regexp_full_match(hospital_pk, '[0-9]{6}') THEN hospital_pk END AS hospital_id,
    collection_week AS week_text,
    coalesce(collection_week, '') IN {{missing_tokens}} AS week_missing,
    CASE
        WHEN regexp_full_match(collection_week, '\d{4}-\d\d-\d\d') THEN try_strptime(collection_week, '%Y-%m-%d')
        WHEN regexp_full_match(collection_week, '\d{4}/\d\d?/\d\d?') THEN try_strptime(collection_week, '%Y/%m/%d')
        WHEN regexp_full_match(collection_week, '\d\d?/\d\d?/\d{4}') THEN try_strptime(collection_week, '%m/%d/%Y')
    END::DATE AS week,
    CASE WHEN hospital_name NOT IN {{missing_tokens}} THEN hospital_name END AS name,
    CASE WHEN state NOT IN {{missing_tokens}} THEN state END AS state,
    CASE WHEN address NOT IN {{missing_tokens}} THEN address END AS address,
    CASE WHEN zip NOT IN {{missing_tokens}} THEN zip END AS zip,
    CASE WHEN fips_code NOT IN {{missing_tokens}} THEN fips_code END AS fips,
    CASE WHEN geocoded_hospital_address NOT IN {{missing_tokens}} THEN geocoded_hospital_address END AS point_text,
    try_cast(given.lat AS DECIMAL(8, 6)) AS latitude,
    try_cast(given.lon AS DECIMAL(9, 6)) AS longitude,
    coalesce(given.lat <> '', false) AND (latitude IS NULL OR longitude IS NULL) AS point_overflows
FROM point
