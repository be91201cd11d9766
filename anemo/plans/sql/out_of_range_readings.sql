-- Measure values outside their physical range, or not finite.
WITH cells AS (
  UNPIVOT (SELECT id, nacelle_position, wind_direction, ambient_air_temp, bearing_temp, blade_pitch_angle,
                  gearbox_sump_temp, generator_speed, hub_speed, power, wind_speed, gear_temp, generator_temp
           FROM stored_readings)
  ON COLUMNS(* EXCLUDE (id)) INTO NAME column_name VALUE value
)
SELECT c.id, c.column_name, c.value, f.lo, f.hi
FROM cells c JOIN field_specs f ON f.column_name = c.column_name
WHERE f.lo IS NOT NULL AND f.hi IS NOT NULL AND c.value IS NOT NULL
  AND (NOT isfinite(c.value) OR c.value < f.lo OR c.value > f.hi)
