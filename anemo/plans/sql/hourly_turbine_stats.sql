-- Per turbine and UTC hour: readings and statistics over non-NaN values.
SELECT turbine_id, to_timestamp(floor(epoch_us("timestamp") / 3600000000) * 3600) AS hour_start,
       count(*) AS readings,
       avg(CASE WHEN NOT isnan(power) THEN power END) AS avg_power,
       min(CASE WHEN NOT isnan(power) THEN power END) AS min_power,
       max(CASE WHEN NOT isnan(power) THEN power END) AS max_power,
       avg(CASE WHEN NOT isnan(wind_speed) THEN wind_speed END) AS avg_wind_speed,
       max(CASE WHEN NOT isnan(gear_temp) THEN gear_temp END) AS max_gear_temp
FROM stored_readings
WHERE turbine_id IS NOT NULL AND "timestamp" IS NOT NULL
GROUP BY 1, 2
