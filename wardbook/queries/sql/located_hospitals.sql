-- The hospitals whose coordinates lie on the Earth.
FROM hospitals WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
