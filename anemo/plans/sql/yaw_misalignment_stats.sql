-- Angle between nacelle and wind direction per turbine, in degrees within [0, 180].
WITH d AS (
  SELECT turbine_id, abs(nacelle_position - wind_direction) % 360 AS d
  FROM stored_readings
  WHERE turbine_id IS NOT NULL AND isfinite(nacelle_position) AND isfinite(wind_direction)
), m AS (SELECT turbine_id, least(d, 360 - d) AS mis FROM d)
SELECT turbine_id, count(*) AS readings, avg(mis) AS avg_misalignment, max(mis) AS max_misalignment,
       avg(CASE WHEN mis > 30 THEN CAST(1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END) AS share_over_30
FROM m GROUP BY 1
