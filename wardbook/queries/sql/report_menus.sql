-- The choices of the dashboard's menus.
SELECT DISTINCT
    'week' AS menu, collection_week::VARCHAR AS choice, dense_rank() OVER (ORDER BY collection_week)::INTEGER AS ordinal
FROM weekly_beds
UNION SELECT 'rating', quality_score::VARCHAR, NULL FROM {{covid_by_rating}}
UNION SELECT 'state', state, NULL FROM {{emergency_map}}
UNION SELECT 'zip', zip, NULL FROM {{emergency_map}}
