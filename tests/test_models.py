"""Operating states and forecasts on made-up turbines, and on the given readings."""

import random

from anemo.plans import models

# Made-up centres of wind speed (m/s), power (kW) and blade pitch (degrees).
PLANTED = {"idle": (3, 60, 5), "partial load": (9, 700, 5), "full load": (16, 1450, 20), "curtailed": (15, 200, 85)}


def test_planted_states_are_found_and_stay_the_same(spark):
    rng = random.Random(5)
    rows = [(i, state, *(rng.gauss(centre, 0.03 * spread) for centre, spread in zip(PLANTED[state], (13, 1400, 80))))
            for i, state in enumerate(rng.choices(list(PLANTED), weights=(8, 4, 2, 1), k=1500))]
    readings = spark.createDataFrame(rows, "id long, planted string, wind_speed double, power double, blade_pitch_angle double")
    first, again = (dict(models.operating_states(readings, seed=3).select("id", "state").collect()) for _ in range(2))
    assert first == again == {i: state for i, state, *_ in rows}


def test_strong_wind_at_full_power_is_not_curtailed():
    assert models.name_states([(6, 200), (11, 970), (15, 1430), (20, 1470)]) == ["idle", "partial load", "full load", "full load"]


def test_forecasts_beat_the_last_hour_on_held_out_hours(spark):
    rng = random.Random(7)
    rows = []
    for turbine in range(20):
        level = rng.uniform(200, 1200)
        for hour in range(200):
            level += rng.gauss(0, 10)
            if rng.random() < 0.9:
                rows.append((f"T{turbine}", hour, level + rng.gauss(0, 80)))
    errors = {"forecast": 0.0, "last": 0.0}
    # Each of these hours is forecast from the hours before it alone.
    for cut in (150, 170, 190):
        known = [row for row in rows if row[1] < cut] + [(f"T{t}", cut, None) for t in range(20)]
        hours = spark.createDataFrame(known, "turbine_id string, hour long, power double")
        forecasts = {r.turbine_id: r.forecast for r in models.hourly_forecasts(hours).where("power is null").collect()}
        for turbine, hour, power in rows:
            if hour == cut:
                last = max(row[1:] for row in rows if row[0] == turbine and row[1] < cut)[1]
                errors["forecast"] += (forecasts[turbine] - power) ** 2
                errors["last"] += (last - power) ** 2
    assert errors["forecast"] < 0.8 * errors["last"]


def test_every_turbine_with_power_gets_a_forecast(spark, small):
    rows = models.power_forecast_next_hour(spark, small).collect()
    assert rows and len({r.turbine_id for r in rows}) == len(rows)
    assert all(50 <= r.forecast_power <= 1500 for r in rows)


def test_forecast_weighs_hours_by_age(spark):
    hours = spark.createDataFrame([("A", 1, 100.0), ("A", 3, 200.0), ("A", 4, None), ("B", 9, None)], "turbine_id string, hour long, power double")
    got = {r.turbine_id: r.forecast for r in models.hourly_forecasts(hours, keeps=(0.5,)).where("power is null").collect()}
    assert got == {"A": (100 * 0.25 + 200) / 1.25, "B": None}
