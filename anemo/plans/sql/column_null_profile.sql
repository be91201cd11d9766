-- Rows, nulls and NaN values per column of the readings table.
WITH cols AS (
  UNPIVOT (
    SELECT count(*) AS row_count,
      count(*) - count(id) AS n_id, 0 AS x_id,
      count(*) - count(turbine_id) AS n_turbine_id, 0 AS x_turbine_id,
      count(*) - count(nacelle_position) AS n_nacelle_position, count(*) FILTER (WHERE isnan(nacelle_position)) AS x_nacelle_position,
      count(*) - count(wind_direction) AS n_wind_direction, count(*) FILTER (WHERE isnan(wind_direction)) AS x_wind_direction,
      count(*) - count(ambient_air_temp) AS n_ambient_air_temp, count(*) FILTER (WHERE isnan(ambient_air_temp)) AS x_ambient_air_temp,
      count(*) - count(bearing_temp) AS n_bearing_temp, count(*) FILTER (WHERE isnan(bearing_temp)) AS x_bearing_temp,
      count(*) - count(blade_pitch_angle) AS n_blade_pitch_angle, count(*) FILTER (WHERE isnan(blade_pitch_angle)) AS x_blade_pitch_angle,
      count(*) - count(gearbox_sump_temp) AS n_gearbox_sump_temp, count(*) FILTER (WHERE isnan(gearbox_sump_temp)) AS x_gearbox_sump_temp,
      count(*) - count(generator_speed) AS n_generator_speed, count(*) FILTER (WHERE isnan(generator_speed)) AS x_generator_speed,
      count(*) - count(hub_speed) AS n_hub_speed, count(*) FILTER (WHERE isnan(hub_speed)) AS x_hub_speed,
      count(*) - count(power) AS n_power, count(*) FILTER (WHERE isnan(power)) AS x_power,
      count(*) - count(wind_speed) AS n_wind_speed, count(*) FILTER (WHERE isnan(wind_speed)) AS x_wind_speed,
      count(*) - count(gear_temp) AS n_gear_temp, count(*) FILTER (WHERE isnan(gear_temp)) AS x_gear_temp,
      count(*) - count(generator_temp) AS n_generator_temp, count(*) FILTER (WHERE isnan(generator_temp)) AS x_generator_temp,
      count(*) - count("timestamp") AS n_timestamp, 0 AS x_timestamp
    FROM stored_readings
  ) ON COLUMNS(* EXCLUDE (row_count)) INTO NAME k VALUE v
)
SELECT substr(k, 3) AS column_name, any_value(row_count) AS row_count,
       CAST(sum(CASE WHEN k LIKE 'n\_%' ESCAPE '\' THEN v ELSE 0 END) AS BIGINT) AS null_count,
       CAST(sum(CASE WHEN k LIKE 'x\_%' ESCAPE '\' THEN v ELSE 0 END) AS BIGINT) AS nan_count
FROM cols GROUP BY 1
