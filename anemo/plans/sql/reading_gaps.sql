-- Consecutive distinct timestamps of a turbine more than 30 minutes apart.
WITH t AS (
  SELECT DISTINCT turbine_id, "timestamp" FROM stored_readings
  WHERE turbine_id IS NOT NULL AND "timestamp" IS NOT NULL
), p AS (
  SELECT turbine_id, lag("timestamp") OVER (PARTITION BY turbine_id ORDER BY "timestamp") AS gap_start,
         "timestamp" AS gap_end FROM t
)
SELECT turbine_id, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM p WHERE gap_start IS NOT NULL AND (epoch_us(gap_end) - epoch_us(gap_start)) > 1800000000
