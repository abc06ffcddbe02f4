"""Drift statistics on small tables built here, against worked examples and brute force."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from shopcast.functions.stats import chi_square_tail, kolmogorov_tail, normal_two_sided
from shopcast.operators import drift as D


def _compare(spark, base_rows, cur_rows, schema="v int", **kw):
    return D.Comparison(spark.createDataFrame(base_rows, schema), spark.createDataFrame(cur_rows, schema), **kw)


def test_ks_and_wasserstein_example(spark):
    comp = _compare(spark, [(i,) for i in range(1, 7)], [(i,) for i in range(3, 9)])
    ks = comp.ks().first()
    assert ks["statistic"] == pytest.approx(1 / 3)
    assert ks["p_value"] == pytest.approx(kolmogorov_tail((1 / 3) * math.sqrt(36 / 12)))
    ws = comp.wasserstein().first()
    assert ws["distance"] == pytest.approx(2.0)
    assert ws["normed"] == pytest.approx(1.171080, abs=1e-6)


def test_chi_square_example(spark):
    base = [("a",)] * 50 + [("b",)] * 30 + [("c",)] * 20
    cur = [("a",)] * 30 + [("b",)] * 30 + [("c",)] * 40
    row = _compare(spark, base, cur, "v string").chi_square().first()
    assert row["levels"] == 3
    assert row["statistic"] == pytest.approx(28.0)
    assert row["p_value"] == pytest.approx(8.3153e-07, rel=1e-4)


def test_chi_square_unseen_level(spark):
    row = _compare(spark, [("a",), ("b",)], [("a",), ("z",)], "v string").chi_square().first()
    assert row["statistic"] is None and row["p_value"] == 0.0


def test_z_test_example(spark):
    base = [(1,)] * 50 + [(0,)] * 50
    cur = [(1,)] * 70 + [(0,)] * 30
    row = _compare(spark, base, cur).z_test().first()
    assert row["statistic"] == pytest.approx(2.886751, abs=1e-6)
    assert row["p_value"] == pytest.approx(0.003892, abs=1e-6)


def test_jensen_shannon_extremes(spark):
    apart = _compare(spark, [("a",)] * 3, [("b",)] * 4, "v string").jensen_shannon().first()
    assert apart["distance"] == pytest.approx(math.sqrt(math.log(2)))
    same = _compare(spark, [("a",), ("b",)], [("a",), ("b",)], "v string").jensen_shannon().first()
    assert same["distance"] == pytest.approx(0.0, abs=1e-12)


def test_table_against_itself_has_no_drift(spark):
    rows = [(i % 7, float(i * 13 % 101), "x" if i % 3 else None) for i in range(500)]
    schema = "a int, b double, c string"
    df = spark.createDataFrame(rows, schema)
    summary = D.Comparison(df, df).summary().first()
    assert summary["n_drifted"] == 0 and summary["n_columns"] == 3


def test_running_totals_over_many_ranges(spark):
    """Largest gap and area between the distribution functions, against plain counting."""
    base = [i * 7 % 997 for i in range(3000)]
    cur = [i * 11 % 991 + 5 for i in range(2500)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # keeps the ranges apart
    try:
        comp = _compare(spark, [(x,) for x in base], [(x,) for x in cur])
        row = D.numeric_stats(comp.counts, comp.profile).first()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    values = sorted({*base, *cur})
    gaps = [abs(sum(b <= x for b in base) / len(base) - sum(c <= x for c in cur) / len(cur)) for x in values]
    area = sum(g * (after - x) for g, x, after in zip(gaps, values, values[1:]))
    assert abs(row["ks"] - max(gaps)) < 1e-12 and abs(row["distance"] - area) < 1e-9


def test_empty_side_gives_nulls(spark):
    comp = _compare(spark, [(1,), (2,)], [(None,)])
    verdict = {r["column_name"]: r for r in comp.verdicts().collect()}
    assert verdict["v"]["score"] is None and verdict["v"]["drifted"] is None


def test_tail_functions():
    assert chi_square_tail(28.0, 2) == pytest.approx(math.exp(-14))
    assert chi_square_tail(3.84145882, 1) == pytest.approx(0.05, rel=1e-6)
    assert normal_two_sided(1.959963985) == pytest.approx(0.05, rel=1e-6)
    assert kolmogorov_tail(1.3580986) == pytest.approx(0.05, rel=1e-4)
    assert kolmogorov_tail(0.01) == 1.0


def test_quantile_sketches_close_to_exact(spark):
    base = spark.createDataFrame([(float(i % 500),) for i in range(5000)], "v double")
    cur = spark.createDataFrame([(float(i % 450 + 30),) for i in range(4000)], "v double")
    exact = D.Comparison(base, cur)
    sk = D.quantile_sketches(base, cur, ["v"])
    approx_ks = D.ks_from_sketches(sk).first()["statistic"]
    assert approx_ks == pytest.approx(exact.ks().first()["statistic"], abs=0.01)
    approx_w = D.wasserstein_from_sketches(sk).first()["normed"]
    exact_w = exact.wasserstein().first()["normed"]
    assert approx_w == pytest.approx(exact_w, rel=0.05, abs=0.005)


def test_uploads_matching_training_rows_have_no_drift(spark, tmp_path):
    # Made-up daily rows, sent back as one uploaded CSV with the same values.
    from shopcast.plans.monitoring import drift_uploads_vs_training
    days = [(s, (d % 7) + 1, dt.date(2023, 3, 1) + dt.timedelta(days=d), 100 * s + d, 10, 1, d % 2,
             "a" if d == 5 else "0", (d // 3) % 2) for s in (1, 2, 3) for d in range(20)]
    days_df = spark.createDataFrame(days, "Store int, DayOfWeek int, Date date, Sales bigint, Customers bigint, "
                                          "Open int, Promo int, StateHoliday string, SchoolHoliday int")
    days_df.write.parquet(str(tmp_path / "store_days.parquet"))
    lines = [(1, 1, "Store,DayOfWeek,Date,Promo,StateHoliday,SchoolHoliday")]
    lines += [(1, i + 2, f"{s},{dow},{d.isoformat()},{p},{h},{sh}")
              for i, (s, dow, d, _, _, _, p, h, sh) in enumerate(days)]
    spark.createDataFrame(lines, "upload_id bigint, line_no int, line string") \
        .write.parquet(str(tmp_path / "upload_lines.parquet"))
    spark.createDataFrame([(1, "days.csv")], "upload_id bigint, file_name string") \
        .write.parquet(str(tmp_path / "uploads.parquet"))
    verdicts = drift_uploads_vs_training(spark, str(tmp_path)).collect()
    assert len(verdicts) == 8
    assert all(r["score"] is not None and r["drifted"] is False for r in verdicts)


def test_sketched_kinds_cut_at_five_values(spark):
    from shopcast.plans.monitoring import approx_numeric_columns
    schema = "five int, six bigint, frac double, wide int, label string"
    base = spark.createDataFrame([(i % 5, i % 6, [0.0, -0.0, float("nan"), 1.5, 2.5][i % 5], i, "a")
                                  for i in range(300)], schema)
    cur = spark.createDataFrame([(None, 2, float("nan"), 7, "b")], schema)
    kinds = approx_numeric_columns(base, cur, ["five", "six", "frac", "wide", "label"])
    assert kinds == ["six", "wide"]


def test_upload_drift_names_the_client_with_shifted_stores(spark, tmp_path):
    # Made-up daily rows; client "same" sends them back as they are, "shifted" with other store numbers,
    # and one upload has no account.
    from shopcast.plans.monitoring import NO_UPLOADER, upload_drift_by_client
    days = [(s, (d % 7) + 1, dt.date(2023, 3, 1) + dt.timedelta(days=d), 100 * s + d, 10, 1, d % 2, "0", 0)
            for s in range(1, 9) for d in range(15)]
    spark.createDataFrame(days, "Store int, DayOfWeek int, Date date, Sales bigint, Customers bigint, Open int, "
                                "Promo int, StateHoliday string, SchoolHoliday int") \
        .write.parquet(str(tmp_path / "store_days.parquet"))
    header = "Store,DayOfWeek,Date,Promo,StateHoliday,SchoolHoliday"
    lines = []
    for upload_id, shift in [(1, 0), (2, 500), (3, 0)]:
        lines.append((upload_id, 1, header))
        lines += [(upload_id, i + 2, f"{s + shift},{dow},{d.isoformat()},{p},{h},{sh}")
                  for i, (s, dow, d, _, _, _, p, h, sh) in enumerate(days)]
    spark.createDataFrame(lines, "upload_id bigint, line_no int, line string") \
        .write.parquet(str(tmp_path / "upload_lines.parquet"))
    spark.createDataFrame([(1, "a.csv", "same"), (2, "b.csv", "shifted"), (3, "c.csv", None)],
                          "upload_id bigint, file_name string, uploader string") \
        .write.parquet(str(tmp_path / "uploads.parquet"))
    drifted = {(r["uploader"], r["column_name"]) for r in upload_drift_by_client(spark, str(tmp_path)).collect()
               if r["drifted"]}
    assert drifted == {("shifted", "Store")}
    rows = upload_drift_by_client(spark, str(tmp_path)).where(F.col("uploader") == NO_UPLOADER).collect()
    assert len(rows) == 8 and all(r["n_current"] == len(days) for r in rows)


def test_number_types_do_not_matter_and_empty_columns_stay(spark):
    base = spark.range(2000).selectExpr("cast(id % 2 as int) as flag", "cast(null as int) as nothing",
                                        "cast(null as string) as silence")
    current = base.withColumn("flag", base["flag"].cast("double"))
    comparison = D.Comparison(base, current)
    found = {r["column_name"]: r for r in comparison.verdicts().collect()}
    assert found["flag"]["drifted"] is False and found["flag"]["score"] == 0
    assert {c: found[c]["n_baseline"] for c in ("nothing", "silence")} == {"nothing": 0, "silence": 0}
    assert found["nothing"]["drifted"] is None
    assert {r["column_name"] for r in comparison.jensen_shannon().collect()} == {"flag", "nothing", "silence"}
