-- Power statistics per turbine and whole m/s wind-speed bin, finite values only.
SELECT turbine_id, CAST(floor(wind_speed) AS INTEGER) AS ws_bin, count(*) AS readings,
       avg(power) AS avg_power, min(power) AS min_power, max(power) AS max_power
FROM stored_readings
WHERE turbine_id IS NOT NULL AND isfinite(power) AND isfinite(wind_speed)
GROUP BY 1, 2
