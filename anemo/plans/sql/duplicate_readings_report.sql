-- Rows equal in every column but id to a row with a smaller id.
WITH g AS (
  SELECT id,
         min(id) OVER w AS first_id, count(*) OVER w AS copies
  FROM stored_readings
  WINDOW w AS (PARTITION BY turbine_id, nacelle_position, wind_direction, ambient_air_temp, bearing_temp,
               blade_pitch_angle, gearbox_sump_temp, generator_speed, hub_speed, power, wind_speed, gear_temp,
               generator_temp, "timestamp")
)
SELECT id, first_id, copies FROM g WHERE id <> first_id
