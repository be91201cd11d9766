-- One row per group of rows equal in every column but id: the one with the smallest id.
SELECT min(id) AS id, turbine_id, nacelle_position, wind_direction, ambient_air_temp, bearing_temp,
       blade_pitch_angle, gearbox_sump_temp, generator_speed, hub_speed, power, wind_speed, gear_temp,
       generator_temp, "timestamp"
FROM stored_readings
GROUP BY ALL
