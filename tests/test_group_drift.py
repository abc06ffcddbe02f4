"""Groups against one shared baseline: each must come out as if it were compared alone."""

import random

import pytest
from pyspark.sql import functions as F

from shopcast.operators import drift as D
from shopcast.operators.group_drift import GroupComparison

SCHEMA = "g string, amount double, units int, flag int, colour string, blank int"
COLUMNS = ["amount", "units", "flag", "colour", "blank"]


def _rows(rng, group, n, shift, colours):
    return [(group, rng.choice([None, -0.0, 0.0, 1e6 + shift + rng.gauss(0, 50), float(rng.randrange(40))]),
             rng.randrange(9) * 3 + shift, rng.randrange(2), rng.choice(colours), None) for _ in range(n)]


def _same(found, expected):
    assert found.keys() == expected.keys()
    for name, value in expected.items():
        assert found[name] == (pytest.approx(value, rel=1e-9, abs=1e-7) if isinstance(value, float) else value), name


@pytest.mark.parametrize("size", [300, 1500])  # tests for a small baseline, distances for a large one
def test_groups_match_separate_comparisons(spark, size):
    rng = random.Random(size)
    base = spark.createDataFrame(_rows(rng, "", size, 0, "abcdef"), SCHEMA).drop("g").persist()
    rows = (_rows(rng, "alike", 400, 0, "abcdef") + _rows(rng, "moved", 250, 2, "ab") + _rows(rng, "new", 90, -40, "axyz")
            + [("one", 12.5, 6, 1, "c", None)] + [("far", 1e9, -500, 7, None, None)] * 3)
    current = spark.createDataFrame(rows, SCHEMA).persist()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # keeps the ranges apart
    try:
        groups = GroupComparison(base, current, COLUMNS, keys=("g",))
        verdicts = groups.verdicts().collect()
        numeric, categorical = groups.numeric_stats().collect(), groups.categorical_stats().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    # The plain way: a copy of the baseline for every group.
    names = F.explode(F.array(*[F.lit(g) for g in ("alike", "moved", "new", "one", "far")])).alias("g")
    one_zero = F.when(F.col("amount") == 0, 0.0).otherwise(F.col("amount"))
    copied = D.Comparison(base.select(names, "*").withColumn("amount", one_zero), current.withColumn("amount", one_zero),
                          COLUMNS, keys=("g",))
    for rows, expected in ((verdicts, copied.verdicts()), (numeric, D.numeric_stats(copied.counts, copied.profile, ("g",))),
                           (categorical, D.categorical_stats(copied.counts, copied.profile, ("g",)))):
        found = {(r["g"], r["column_name"]): r.asDict() for r in rows}
        for row in expected.collect():
            _same(found.pop((row["g"], row["column_name"])), row.asDict())
        assert not found
    copied.release()
    assert len(verdicts) == 5 * len(COLUMNS)


def test_empty_sides(spark):
    some = spark.createDataFrame([("a", 1, "x"), ("a", 9, "y")], "g string, n int, t string")
    none = some.limit(0)
    assert GroupComparison(some.drop("g"), none, ["n", "t"], keys=("g",)).verdicts().count() == 0
    rows = GroupComparison(none.drop("g"), some, ["n", "t"], keys=("g",)).verdicts().collect()
    assert [(r["n_baseline"], r["n_current"], r["score"], r["drifted"]) for r in rows] == [(0, 2, None, None)] * 2


def test_levels_are_ranked_over_many_ranges(spark):
    from shopcast.operators.features import category_levels
    levels = [f"{i * 37 % 1000:x}" for i in range(1000)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = category_levels(spark.createDataFrame([(v, None) for v in levels], "name string, none string")).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    found = {(r["column_name"], r["slot"]): (r["level"], r["dropped"], r["n_rows"]) for r in rows}
    expected = {("name", i): (v, i == 0, 1) for i, v in enumerate(sorted(levels))}
    assert found == expected | {("none", 0): ("0", True, 1000)}
