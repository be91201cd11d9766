-- Sessions of readings per turbine separated by silences longer than 15 minutes.
WITH r AS (
  SELECT id, turbine_id, "timestamp", CASE WHEN NOT isnan(power) THEN power END AS power,
         lag("timestamp") OVER (PARTITION BY turbine_id ORDER BY "timestamp", id) AS prev
  FROM stored_readings WHERE turbine_id IS NOT NULL AND "timestamp" IS NOT NULL
), s AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us("timestamp") - epoch_us(prev) > 900000000 THEN 1 ELSE 0 END)
            OVER (PARTITION BY turbine_id ORDER BY "timestamp", id ROWS UNBOUNDED PRECEDING) AS session
  FROM r
)
SELECT turbine_id, min("timestamp") AS session_start, max("timestamp") AS session_end, count(*) AS readings,
       avg(power) AS avg_power
FROM s GROUP BY turbine_id, session
