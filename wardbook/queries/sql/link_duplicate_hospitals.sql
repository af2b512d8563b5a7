-- The hospitals that each one reaches through shared addresses and coordinates.
WITH RECURSIVE tidied AS (
    SELECT *, trim(regexp_replace(
        translate(address, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[ \t\r\n]+', ' ', 'g'
    ), ' ') AS street
    FROM hospitals
), links AS (
    SELECT id, id AS other_id FROM tidied
    UNION
    SELECT a.id, b.id FROM tidied a JOIN tidied b USING (zip, street) WHERE zip <> '' AND street <> ''
    UNION
    SELECT a.id, b.id FROM tidied a JOIN tidied b USING (latitude, longitude) WHERE NOT (latitude = 0 AND longitude = 0)
), reach AS (
    FROM links
    UNION
    SELECT reach.id, links.other_id FROM reach JOIN links ON links.id = reach.other_id
)
SELECT id AS hospital_id, min(other_id) AS campus_id, count(*) AS campus_size FROM reach GROUP BY id
