-- Energy per turbine and local day (UTC-06:00): the area under straight lines between readings.
WITH spec AS (SELECT coalesce(lo, -1e308) AS lo, coalesce(hi, 1e308) AS hi FROM field_specs WHERE column_name = 'power'), p AS (
  SELECT turbine_id, epoch_us("timestamp") + -21600000000 AS t, avg(DISTINCT power) AS power
  FROM stored_readings, spec
  WHERE turbine_id IS NOT NULL AND "timestamp" IS NOT NULL AND power BETWEEN lo AND hi GROUP BY 1, 2
), s AS (
  SELECT turbine_id, lag(t) OVER w AS t0, t AS t1, lag(power) OVER w AS p0, power AS p1
  FROM p WINDOW w AS (PARTITION BY turbine_id ORDER BY t)
), d AS (
  SELECT *, unnest(range(t0 // 86400000000, t1 // 86400000000 + 1)) AS day FROM s WHERE t0 IS NOT NULL
), c AS (
  SELECT *, greatest(t0, day * 86400000000) AS a, least(t1, (day + 1) * 86400000000) AS b FROM d
), e AS (
  SELECT *, p0 + (p1 - p0) * (a - t0) / (t1 - t0) AS pa, p0 + (p1 - p0) * (b - t0) / (t1 - t0) AS pb FROM c WHERE a < b
)
SELECT turbine_id, DATE '1970-01-01' + day::INTEGER AS local_date, sum((pa + pb) / 2 * (b - a) / 3.6e9) AS energy_kwh,
       sum(b - a) / 3.6e9 AS covered_hours,
       coalesce(sum(b - a) FILTER (t1 - t0 > 1800000000), 0) / 3.6e9 AS silent_hours
FROM e GROUP BY turbine_id, day
