"""Anomaly scores of made-up readings, and of the given ones."""

import math
import random

import numpy as np

from anemo.plans import anomalies

COLUMNS = "id long, wind double, power double, heat double"


def made_up(rows, seed=3):
    """Readings whose power and heat follow the wind."""
    rng = random.Random(seed)
    return [(i, wind, 100 * wind + rng.gauss(0, 30), 40 + wind + rng.gauss(0, 1))
            for i, wind in enumerate(rng.uniform(3, 12) for _ in range(rows))]


def scores(spark, rows, **settings):
    readings = spark.createDataFrame(rows, COLUMNS)
    return {r.id: r.score for r in anomalies.score_anomalies(readings, ["wind", "power", "heat"], **settings).collect()}


def test_planted_outliers_rank_first(spark):
    # No value of the first two is out of the ordinary: only their combination is.
    planted = [(9001, 11.9, 310.0, 42.0), (9002, 3.1, 1190.0, 52.0), (9003, 1e6, -99999.0, 45.0), (9004, 7.0, 700.0, math.inf)]
    found = scores(spark, made_up(4000) + planted)
    assert set(sorted(found, key=found.get)[-4:]) == {9001, 9002, 9003, 9004}
    assert found == scores(spark, made_up(4000) + planted)


def test_sampled_points_end_where_their_branch_ends():
    # Four different points, one of them twice.
    points = np.array([[0.0, 1.0], [1.0, 1.0], [2.0, 5.0], [9.0, 5.0], [9.0, 5.0]])
    for seed in range(20):
        tree = anomalies.grow_tree(points, 8, np.random.default_rng(seed))
        lengths = anomalies.path_lengths(points, tree)
        # Three splits set four points apart, and one more is counted for the repeated one.
        assert sum(2.0 ** -np.append(lengths[:3], lengths[3] - 1)) == 1.0
        assert lengths[3] == lengths[4]


def test_distance_shortens_the_path():
    tree = anomalies.grow_tree(np.random.default_rng(2).normal(size=(64, 2)), 6, np.random.default_rng(2))
    near, far, farthest = anomalies.path_lengths(np.array([[0.0, 0.0], [0.0, 9.0], [0.0, 1e9]]), tree)
    assert near > far > farthest and math.isclose(farthest, 1.0, abs_tol=1e-6)


def test_missing_values_count_as_usual(spark):
    rows = made_up(500) + [(601, None, None, None), (602, math.nan, 750.0, 47.5), (603, None, None, 47.5)]
    found = scores(spark, rows)
    assert found[601] is None and found[602] < 0.55 and found[603] < 0.55


def test_few_and_equal_readings(spark):
    assert scores(spark, []) == {}
    assert scores(spark, [(1, None, None, None)]) == {1: None}
    equal = scores(spark, [(i, 5.0, 5.0, 5.0) for i in range(50)])
    assert len(equal) == 50 and len(set(equal.values())) == 1
    assert all(0 < score <= 1 for score in [*equal.values(), *scores(spark, [(1, 2.0, None, 3.0)]).values()])


def test_a_small_share_of_the_given_readings_is_flagged(spark, small):
    rows = anomalies.isolation_forest_anomalies(spark, small).collect()
    flagged = [r.score for r in rows if r.unusual]
    assert 0 < len(flagged) <= 0.02 * len(rows)
    assert min(flagged) >= max(r.score for r in rows if r.score is not None and not r.unusual)


def test_odd_rows(spark, odd):
    rows = anomalies.isolation_forest_anomalies(spark, odd)
    assert rows.count() == spark.read.parquet(f"{odd}/stored_readings.parquet").count()
