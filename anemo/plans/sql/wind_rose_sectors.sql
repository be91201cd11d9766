-- Readings per turbine and 22.5-degree compass sector, sector 0 centred on north.
WITH d AS (
  SELECT turbine_id, wind_speed, ((wind_direction % 360) + 360) % 360 AS d
  FROM stored_readings WHERE turbine_id IS NOT NULL AND isfinite(wind_direction)
)
SELECT turbine_id, CAST(floor(((d + 11.25) % 360) / 22.5) AS INTEGER) AS sector, count(*) AS readings,
       avg(CASE WHEN isfinite(wind_speed) THEN wind_speed END) AS avg_wind_speed
FROM d GROUP BY 1, 2
