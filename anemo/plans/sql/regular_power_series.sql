-- Mean power per turbine and ten minutes, empty intervals included and filled from the latest before.
WITH spec AS (SELECT coalesce(lo, -1e308) AS lo, coalesce(hi, 1e308) AS hi FROM field_specs WHERE column_name = 'power'), s AS (
  SELECT turbine_id, epoch_us("timestamp") // 600000000 AS i, count(*) AS readings,
         avg(power) FILTER (power BETWEEN lo AND hi) AS avg_power
  FROM stored_readings, spec WHERE turbine_id IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY 1, 2
), every AS (SELECT turbine_id, unnest(range(min(i), max(i) + 1)) AS i FROM s GROUP BY turbine_id)
SELECT turbine_id, make_timestamp(i * 600000000) AS interval_start, coalesce(readings, 0) AS readings, avg_power,
       last_value(avg_power IGNORE NULLS) OVER (PARTITION BY turbine_id ORDER BY i) AS filled_power
FROM every LEFT JOIN s USING (turbine_id, i)
