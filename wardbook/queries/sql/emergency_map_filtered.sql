-- The map of just the emergency services in Texas.
WITH hospitals AS (FROM hospitals WHERE state = 'TX' AND emergency_service)
FROM {{emergency_map}}
