-- Least-squares line of power on wind speed per turbine.
WITH v AS (SELECT turbine_id, wind_speed AS x, power AS y FROM stored_readings
           WHERE turbine_id IS NOT NULL AND isfinite(power) AND isfinite(wind_speed)),
a AS (SELECT turbine_id, count(*) AS n, covar_pop(x, y) AS c, var_pop(x) AS vx, var_pop(y) AS vy,
             avg(x) AS mx, avg(y) AS my FROM v GROUP BY 1)
SELECT turbine_id, n, c / vx AS slope, my - (c / vx) * mx AS intercept,
       CASE WHEN vy > 0 THEN (c * c) / (vx * vy) END AS r2
FROM a WHERE n >= 2 AND vx > 0
