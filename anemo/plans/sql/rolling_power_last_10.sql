-- Mean of the non-NaN power values over each reading and the nine before it.
SELECT id, turbine_id, "timestamp",
       avg(CASE WHEN NOT isnan(power) THEN power END) OVER (
         PARTITION BY turbine_id ORDER BY "timestamp", id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW
       ) AS rolling_avg_power
FROM stored_readings WHERE turbine_id IS NOT NULL AND "timestamp" IS NOT NULL
