-- The feed rows that lack a usable id, week or score.
WITH given AS (
    SELECT 'capacity' AS feed, row_id, file_id, hospital_pk AS id_text, if(week_missing, 'missing_week', NULL) AS other
    FROM {{capacity_cells}}
    UNION ALL
    SELECT 'rating', row_id, file_id, facility_id, if(unrated, 'unrated', NULL) FROM {{rating_rows}}
)
SELECT feed, row_id, other AS rule, file_id, id_text FROM given WHERE other IS NOT NULL
UNION ALL
SELECT feed, row_id, if(coalesce(id_text, '') IN {{missing_tokens}}, 'missing_id', 'invalid_id'), file_id, id_text
FROM given
WHERE regexp_full_match(id_text, '[0-9]{6}') IS NOT TRUE
