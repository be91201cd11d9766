-- Per turbine and calendar day at UTC-06:00, NaN skipped.
SELECT turbine_id,
       DATE '1970-01-01' + CAST(floor((epoch_us("timestamp") - 21600000000) / 86400000000) AS INTEGER) AS local_date,
       count(*) AS readings,
       avg(CASE WHEN NOT isnan(power) THEN power END) AS avg_power,
       max(CASE WHEN NOT isnan(gearbox_sump_temp) THEN gearbox_sump_temp END) AS max_gearbox_sump_temp,
       max(CASE WHEN NOT isnan(generator_temp) THEN generator_temp END) AS max_generator_temp,
       min(CASE WHEN NOT isnan(ambient_air_temp) THEN ambient_air_temp END) AS min_ambient_air_temp
FROM stored_readings
WHERE turbine_id IS NOT NULL AND "timestamp" IS NOT NULL
GROUP BY 1, 2
