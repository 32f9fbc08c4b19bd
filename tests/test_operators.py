"""Operators against brute-force versions on small made-up rows, including
odd rows: NULL keys and dates, ties, repeated rows and one hot key."""

from __future__ import annotations

import datetime as dt
import os
import random
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tierhouse.operators.history import dedup_latest, next_by_sorted_order, previous_value, version_end_date
from tierhouse.operators.joins import fits_broadcast, has_hot_group, salted_left_join
from tierhouse.operators.numbering import number_rows
from tierhouse.operators.ranking import strictly_ahead_counts
from tierhouse.session import is_default_folder, warehouse_root


def _versions(spark, n=400, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = "HOT" if i % 3 else rnd.choice(["A", "B", "C", None])  # two thirds in one key
        start = None if rnd.random() < 0.05 else dt.datetime(2020, 1, 1) + dt.timedelta(days=rnd.randrange(60))
        rows.append((i, key, start))
    rows += rows[:5]  # repeated rows
    return spark.createDataFrame(rows, "id long, k string, start timestamp_ntz")


def _brute_next(rows):
    """Next start within each key under (start nulls last, id)."""
    groups = {}
    for r in rows:
        groups.setdefault(r[1], []).append(r)
    out = {}
    for key, rs in groups.items():
        rs.sort(key=lambda r: (r[2] is None, r[2] or dt.datetime.min, r[0]))
        for a, b in zip(rs, rs[1:] + [None]):
            out.setdefault((a[0], a[1], a[2]), []).append(None if b is None else b[2])
    return out


def test_skew_safe_end_dates_equal_window(spark):
    df = _versions(spark)
    order = [F.col("start").asc_nulls_last(), F.col("id").asc_nulls_last()]
    got = next_by_sorted_order(df, ["k"], order, "start", "nxt").collect()
    want = _brute_next([tuple(r) for r in df.collect()])
    seen = {}
    for r in got:
        seen.setdefault((r["id"], r["k"], r["start"]), []).append(r["nxt"])
    assert {k: sorted(v, key=repr) for k, v in seen.items()} == {k: sorted(v, key=repr) for k, v in want.items()}
    # and the dispatching operator gives the same end dates as the window
    skew = version_end_date(df, ["k"], "start", "end", tiebreak=[F.col("id").asc_nulls_last()])
    plain = version_end_date(df, ["k"], "start", "end", tiebreak=[F.col("id").asc_nulls_last()], skew_safe=False)
    assert sorted(map(tuple, skew.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)


def test_number_rows_is_dense_and_ordered(spark):
    df = _versions(spark).repartition(7)
    out = number_rows(df, [F.col("start").asc_nulls_last(), F.col("id").asc_nulls_last()], "n").collect()
    assert sorted(r["n"] for r in out) == list(range(1, len(out) + 1))
    ordered = sorted(out, key=lambda r: r["n"])
    keys = [(r["start"] is None, r["start"] or dt.datetime.min, r["id"]) for r in ordered]
    assert keys == sorted(keys)


def test_dedup_latest_null_date_wins(spark):
    rows = [(1, dt.date(2020, 1, 1), "a"), (1, dt.date(2021, 1, 1), "b"), (2, dt.date(2021, 1, 1), "c"),
            (2, None, "d"), (None, dt.date(2022, 1, 1), "e"), (3, None, "f"), (3, None, "f")]
    df = spark.createDataFrame(rows, "id long, d date, v string")
    got = sorted((r["id"], r["v"]) for r in dedup_latest(df, ["id"], "d").collect() if r["id"] is not None)
    assert got == [(1, "b"), (2, "d"), (3, "f")]


def test_salted_join_equals_plain_join(spark):
    rnd = random.Random(5)
    probe = spark.createDataFrame(
        [(i, "HOT" if i % 2 else rnd.choice(["x", "y", None])) for i in range(300)], "i long, k string")
    build = spark.createDataFrame([("HOT", 1), ("HOT", 2), ("x", 3), (None, 4)], "bk string, v long")
    got = salted_left_join(probe, build, "k", "bk", salts=8).select("i", "v").collect()
    want = probe.join(build, F.col("k") == F.col("bk"), "left").select("i", "v").collect()
    assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, want), key=repr)


def test_strictly_ahead_counts_equal_rank(spark):
    vals = spark.createDataFrame([(v,) for v in [5, 3, 3, 9, 1, 5, 5, None]], "x long")
    got = {r["x"]: r["_ahead"] for r in strictly_ahead_counts(vals, "x", larger_first=False).collect()}
    ranked = vals.where("x is not null").withColumn("r", F.rank().over(Window.orderBy("x"))).collect()
    assert got == {r["x"]: r["r"] - 1 for r in ranked}


def test_salted_join_with_hot_build_key(spark):
    rnd = random.Random(9)
    probe = spark.createDataFrame(
        [(i, rnd.choice(["HOT", "x", "y", None, "none"])) for i in range(60)], "i long, k string")
    build = spark.createDataFrame(
        [("HOT", j) for j in range(200)] + [("x", 1000), ("x", 1001), (None, 5)], "bk string, v long")
    got = salted_left_join(probe, build, "k", "bk", salts=8, hot=[], hot_build=["HOT"]).select("i", "v")
    want = probe.join(build, F.col("k") == F.col("bk"), "left").select("i", "v")
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
    # sampled detection finds the hot build key by itself
    auto = salted_left_join(probe, build, "k", "bk", salts=8).select("i", "v")
    assert sorted(map(tuple, auto.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_previous_value_skew_safe_equals_lag(spark):
    df = _versions(spark)
    order = [F.col("start").asc_nulls_last(), F.col("id").asc_nulls_last()]
    skew = previous_value(df, ["k"], order, "start", "prev")
    plain = previous_value(df, ["k"], order, "start", "prev", skew_safe=False)
    assert sorted(map(tuple, skew.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)


def test_numbering_with_a_hot_group_of_copies(spark):
    from tierhouse.operators.numbering import has_hot_copies, number_rows_with_copies
    rows = [(7, "same")] * 3000 + [(i, f"r{i % 50}") for i in range(2000)] + [(None, None)] * 3
    df = spark.createDataFrame(rows, "a long, b string")
    assert has_hot_copies(df)
    order = [F.col("a").asc_nulls_last(), F.col("b").asc_nulls_last()]
    out = number_rows_with_copies(df, order, "n", chunk=700).collect()
    assert sorted(r["n"] for r in out) == list(range(1, len(rows) + 1))
    assert sorted(((r["a"], r["b"]) for r in out), key=repr) == sorted(rows, key=repr)
    ranked = sorted(out, key=lambda r: r["n"])
    keys = [(r["a"] is None, r["a"] or 0, r["b"] or "") for r in ranked]
    assert keys == sorted(keys)
    # the dispatching numbering takes this path by itself and agrees
    auto = number_rows(df, order, "n").collect()
    assert sorted(map(tuple, auto), key=repr) == sorted(map(tuple, out), key=repr)


def test_broadcasts_are_bound_by_bytes(spark):
    wide = spark.createDataFrame([(i, "x" * 5_000) for i in range(20)], "id long, t string")
    assert fits_broadcast(wide) and fits_broadcast(wide.limit(0))
    assert not fits_broadcast(wide, max_bytes=50_000)
    assert not fits_broadcast(wide, max_rows=19)
    assert fits_broadcast(wide.select("id"), max_bytes=50_000)


def test_end_dates_of_many_rows_without_a_key(spark):
    start = dt.datetime(2020, 1, 1)
    rows = [(None if i % 10 else f"k{i % 7}", start + dt.timedelta(hours=i), i) for i in range(4_000)]
    df = spark.createDataFrame(rows, "k string, start timestamp_ntz, id long")
    assert has_hot_group(df, "k") and not has_hot_group(df, "id")
    spread = version_end_date(df, ["k"], "start", "end")
    assert "lead(" not in spread._jdf.queryExecution().optimizedPlan().toString()
    plain = version_end_date(df, ["k"], "start", "end", skew_safe=False)
    assert sorted(map(tuple, spread.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)


def test_the_default_folder_is_told_from_shared_ones():
    assert is_default_folder("spark-warehouse")
    assert is_default_folder("file:" + os.path.abspath("spark-warehouse"))
    assert not is_default_folder("hdfs://store/spark-warehouse")
    assert not is_default_folder("/shared/warehouse")


def test_layers_go_beside_the_checkpoints_on_a_cluster_without_a_warehouse_folder():
    def root(checkpoints: str | None) -> str:
        conf = {"spark.sql.warehouse.dir": "file:" + os.path.abspath("spark-warehouse")}
        context = SimpleNamespace(master="spark://host:7077", getCheckpointDir=lambda: checkpoints)
        return warehouse_root(SimpleNamespace(conf=SimpleNamespace(get=lambda k, *d: conf.get(k, *d)), sparkContext=context))

    assert root("hdfs://store/shared/5f0c") == "hdfs://store/shared/tierhouse"
    with pytest.raises(ValueError, match="shared storage"):
        root(None)


def test_layers_go_beside_the_checkpoints_when_executors_are_processes_of_their_own():
    def root(master: str, **checkpoints: str) -> str:
        conf = {"spark.sql.warehouse.dir": "file:" + os.path.abspath("spark-warehouse"),
                **{"spark.checkpoint.dir": path for path in checkpoints.values()}}
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return warehouse_root(SimpleNamespace(conf=SimpleNamespace(get=lambda k, *d: conf.get(k, *d)), sparkContext=context))

    own = "file:" + os.path.abspath("spark-warehouse/tierhouse")
    assert root("local-cluster[3,4,10240]", checkpoints="file:/shared") == "file:/shared/tierhouse"
    assert root("spark://host:7077", checkpoints="file:/shared") == "file:/shared/tierhouse"
    assert root("local[4]", checkpoints="file:/shared") == own
    assert root("local-cluster[3,4,10240]") == own
