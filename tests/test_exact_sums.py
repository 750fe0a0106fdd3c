"""Sums and update passes that don't depend on the order of rows."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from centrum.functions.exact_sums import exact_mean, exact_sum
from centrum.operators.assign import convergence_check


def numbers():
    rng = random.Random(3)
    return [rng.choice([-1, 1]) * rng.random() * 10.0 ** rng.randint(-6, 13) for _ in range(4000)] + [0.0, -0.0, 0.1, 2.0**47]


def test_sum_is_the_rounded_true_sum_in_any_order(spark):
    x = numbers()
    rows = spark.createDataFrame([(v, i % 2) for i, v in enumerate(x)] + [(None, 0), (None, 2)], "x double, g int")
    found = [
        sorted(map(tuple, some.groupBy("g").agg(exact_sum(F.col("x")), exact_mean(F.col("x"))).collect()))
        for some in (rows.coalesce(1), rows.orderBy("x").coalesce(1), rows.repartition(50))
    ]
    assert found[0] == found[1] == found[2] and found[0][2] == (2, None, None)
    for g in (0, 1):
        own = x[g::2]
        assert math.isclose(found[0][g][1], math.fsum(own), rel_tol=1e-15) and math.isclose(found[0][g][2], math.fsum(own) / len(own), rel_tol=1e-15)


def test_very_large_numbers_are_still_added(spark):
    rows = spark.createDataFrame([(v,) for v in (1e300, -3e200, 1.5, 2.0**48, -(2.0**60))], "x double")
    assert rows.agg(exact_sum(F.col("x"))).first()[0] == 1e300


def test_convergence_check_has_the_same_bits_for_any_partitions(spark):
    rng = random.Random(4)
    x = [[rng.gauss(c, 1) for _ in range(4)] for c in (0, 5) for _ in range(500)]
    points = spark.createDataFrame([(v,) for v in x], "features array<double>")
    still = [(c, [math.fsum(v[i] for v in x[500 * c : 500 * c + 500]) / 500 for i in range(4)]) for c in (0, 1)]
    models = {"still": still, "moved": [(0, [1.0] * 4), (1, [4.0] * 4)]}
    found = [{tuple(r) for r in convergence_check(points.repartition(n), models).collect()} for n in (1, 200)]
    assert found[0] == found[1] and {r[0]: r[3:] for r in found[0]}["moved"] == (False, False)
