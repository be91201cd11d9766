"""Readings that are unlike the others across all their measures, found by random trees."""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from ..sources.tables import Tables

LARGEST = 1e30  # stands for infinity, so that ranges stay finite


def mean_depth(rows: int) -> float:
    """The mean number of random splits that set one of ``rows`` different rows apart."""
    if rows < 2:
        return 0.0
    return 2 * sum(1 / i for i in range(1, rows)) - 2 * (rows - 1) / rows


class Tree(NamedTuple):
    """Random splits of some points. The children of node n are 2n, for values below the split, and 2n + 1.

    A branch that ends early goes on to the left, so that every path has the same number of steps.
    """

    measure: np.ndarray  # per node: which measure is compared
    split: np.ndarray
    low: np.ndarray  # per measure and node: the range of the node's points
    high: np.ndarray
    length: np.ndarray  # per path, from left to right


def grow_tree(points: np.ndarray, levels: int, rng: np.random.Generator) -> Tree:
    """Split ``points`` at random until they differ no more, or ``levels`` times; wide ranges are split more often."""
    nodes, measures = 2 ** levels, points.shape[1]
    tree = Tree(np.zeros(nodes, int), np.full(nodes, math.inf), np.full((measures, nodes), -math.inf),
                np.full((measures, nodes), math.inf), np.zeros(nodes))
    open_nodes = [(1, 0, points)]
    while open_nodes:
        node, level, rows = open_nodes.pop()
        low, high = rows.min(axis=0), rows.max(axis=0)
        if level < levels:
            tree.low[:, node], tree.high[:, node] = low, high
        if level == levels or not (high > low).any():
            tree.length[(node << (levels - level)) - nodes] = level + mean_depth(len(rows))
            continue
        at = rng.choice(measures, p=(high - low) / (high - low).sum())
        # Above the lowest value and at most the highest: neither side is empty.
        value = max(high[at] - (high[at] - low[at]) * rng.random(), np.nextafter(low[at], math.inf))
        tree.measure[node], tree.split[node] = at, value
        right = rows[:, at] >= value
        open_nodes += [(2 * node, level + 1, rows[~right]), (2 * node + 1, level + 1, rows[right])]
    return tree


def path_lengths(points: np.ndarray, tree: Tree) -> np.ndarray:
    """How many splits would set each point apart, on average, had it been among the tree's points.

    The further a point lies outside the range of a node's points, the likelier a random
    split there falls between them.
    """
    columns, rows = np.ascontiguousarray(points.T), np.arange(len(points))
    width = (tree.high - tree.low).sum(axis=0)
    node, left, total = np.ones(len(points), int), np.ones(len(points)), np.zeros(len(points))
    for step in range(1, len(tree.split).bit_length()):
        outside = np.maximum(np.maximum(tree.low[:, node] - columns, columns - tree.high[:, node]), 0).sum(axis=0)
        apart = left * np.divide(outside, outside + width[node], out=np.zeros(len(points)), where=outside > 0)
        total += apart * step
        left -= apart
        node = 2 * node + (points[rows, tree.measure[node]] >= tree.split[node])
    return total + left * tree.length[node - len(tree.split)]


def score_anomalies(readings: DataFrame, measures: list[str], trees: int = 100, sample_rows: int = 256, seed: int = 1) -> DataFrame:
    """Add ``score``, from 0 to 1: how few random splits set a reading apart from the others.

    About 0.5 is usual; the nearer to 1, the more unlike the others. Each tree is grown on
    ``sample_rows`` readings; the samples, about ``trees * sample_rows`` readings together,
    pass through the driver, all others are scored where they are. Each measure counts by
    its usual spread. A missing value or NaN counts as the measure's median. A reading
    without any value has no score.
    """
    given = [F.nanvl(F.col(f"`{c}`").cast("double"), F.lit(None).cast("double")) for c in measures]
    bounded = [F.when(value.isNotNull(), F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), value))) for value in given]
    any_value = F.coalesce(*given).isNotNull()
    share = min(1.0, trees * sample_rows / max(1, readings.count()))
    drawn = readings.where(any_value).select(*(value.alias(f"m{i}") for i, value in enumerate(bounded)))
    points = drawn.sample(share, seed=seed).toPandas().to_numpy(dtype=float)
    if not len(points):
        return readings.withColumn("score", F.lit(None).cast("double"))
    known = [column[~np.isnan(column)] for column in points.T]
    medians = np.array([np.median(column) if len(column) else 0.0 for column in known])
    spreads = np.array([np.subtract(*np.quantile(column, (0.9, 0.1))) if len(column) else 0.0 for column in known])
    spreads[spreads == 0] = 1.0

    def scaled(values: np.ndarray) -> np.ndarray:
        return (np.where(np.isnan(values), medians, values) - medians) / spreads

    points = scaled(points)
    rng = np.random.default_rng(seed)
    size = min(sample_rows, len(points))
    levels = max(1, math.ceil(math.log2(size)))
    forest = [grow_tree(points[rng.choice(len(points), size, replace=False)], levels, rng) for _ in range(trees)]
    usual = trees * (mean_depth(size) or 1.0)

    @F.pandas_udf("double")
    def score(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for batch in batches:
            values = scaled(np.column_stack([column.to_numpy(dtype=float) for column in batch]))
            yield pd.Series(2.0 ** (-sum(path_lengths(values, tree) for tree in forest) / usual))

    return readings.withColumn("score", F.when(any_value, score(*bounded)))


def isolation_forest_anomalies(spark: SparkSession, source: str, unusual_share: float = 0.01) -> DataFrame:
    """Every stored reading's anomaly score over its twelve measures; the most unusual hundredth is flagged."""
    tables = Tables(spark, source)
    ensure_checkpoint_dir(spark)
    scored = score_anomalies(tables.stored_readings, tables.spec.measure_columns).select("id", "turbine_id", "timestamp", "score").checkpoint()
    least = scored.agg(F.percentile_approx("score", 1 - unusual_share, 10_000)).first()[0]
    return scored.withColumn("unusual", F.coalesce(F.col("score") >= F.lit(least).cast("double"), F.lit(False)))
