-- Runs of six or more readings in a row with the same value, per turbine and sensor.
WITH d AS (
  SELECT min(id) AS id, * EXCLUDE (id) FROM stored_readings
  WHERE turbine_id IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY ALL
), v AS (
  UNPIVOT d ON COLUMNS(* EXCLUDE (id, turbine_id, "timestamp")) INTO NAME column_name VALUE value
), c AS (
  SELECT *, coalesce(value <> lag(value) OVER w, true) AS changed
  FROM v WHERE column_name IN (SELECT column_name FROM field_specs WHERE wire_type = 'float')
  WINDOW w AS (PARTITION BY turbine_id, column_name ORDER BY "timestamp", id)
), r AS (
  SELECT *, count(*) FILTER (changed) OVER (PARTITION BY turbine_id, column_name ORDER BY "timestamp", id) AS run FROM c
)
SELECT turbine_id, column_name, arg_min(id, ("timestamp", id)) AS first_id, min("timestamp") AS run_start, max("timestamp") AS run_end,
       count(*) AS readings, arg_min(value, ("timestamp", id)) AS value
FROM r GROUP BY turbine_id, column_name, run HAVING count(*) >= 6
