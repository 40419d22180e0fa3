import datetime
import random

import pandas as pd
from pyspark.sql import Window
from pyspark.sql import functions as F

from mothcast.operators import captures as cap
from mothcast.operators.neighbours import with_neighbours


def _one_trap(spark, counts, start=datetime.date(2023, 4, 3), trap_muni=1):
    days = []
    d = start
    while len(days) < len(counts):
        if d.weekday() in (0, 2, 4):
            days.append(d)
        d += datetime.timedelta(days=1)
    rows = [(i + 1, 10, days[i], counts[i]) for i in range(len(counts))]
    captures = spark.createDataFrame(rows, "capture_id long, trap_id long, day date, moths long")
    traps = spark.createDataFrame([(10, "t", trap_muni)], "trap_id long, name string, municipality_id long")
    return captures, traps


def test_pressure_and_label_hand_case(spark):
    captures, traps = _one_trap(spark, [0, 0, 0, 0, 2, 1, 0, 0, 0, 0, 0, 0])
    out = cap.capture_series(captures, traps).orderBy("capture_id").collect()
    assert [r["pressure"] for r in out] == [0, 0, 0, 0, 2, 3, 3, 1, 0, 0, 0, 0]
    assert [r["label"] for r in out] == [0, 0, 1, 1, 1, 1, 1, 0, 0, 0, 0, 0]


def test_pressure_resets_at_year_start(spark):
    captures, traps = _one_trap(spark, [5, 5, 5, 5])
    out = cap.capture_series(captures, traps).orderBy("capture_id").collect()
    assert [r["pressure"] for r in out] == [0, 0, 0, 3]


def test_null_counts_are_zero_and_unassigned_traps_dropped(spark):
    captures = spark.createDataFrame(
        [(1, 10, datetime.date(2023, 5, 1), None), (2, 11, datetime.date(2023, 5, 1), 4),
         (3, 10, None, 4)], "capture_id long, trap_id long, day date, moths long")
    traps = spark.createDataFrame([(10, "a", 1), (11, "b", None)], "trap_id long, name string, municipality_id long")
    out = cap.capture_series(captures, traps).collect()
    assert [(r["capture_id"], r["moths"]) for r in out] == [(1, 0)]


def _random_rows(spark, n=600, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        g = rnd.choice([1, 1, 1, 2, 3])  # group 1 is hot
        day = datetime.date(2022, 12, 20) + datetime.timedelta(days=rnd.randint(0, 30))
        rows.append((i, g, day, rnd.randint(0, 5), rnd.randint(0, 4)))
    return spark.createDataFrame(rows, "id long, g long, day date, k long, v long")


def test_neighbours_match_plain_window(spark):
    df = _random_rows(spark)
    got = with_neighbours(df, ["g"], "day", ["k", "id"], F.col("v"), before=3, after=3)
    w = Window.partitionBy("g").orderBy("day", "k", "id")
    ref = df.select("id", *[F.lag("v", j).over(w).alias(f"p{j}") for j in range(1, 4)],
                    *[F.lead("v", j).over(w).alias(f"n{j}") for j in range(1, 4)])
    a = got.select("id", *[F.col(f"nb_prev_{j}").alias(f"p{j}") for j in range(1, 4)],
                   *[F.col(f"nb_next_{j}").alias(f"n{j}") for j in range(1, 4)]).toPandas()
    b = ref.toPandas()
    pd.testing.assert_frame_equal(a.sort_values("id").reset_index(drop=True),
                                  b.sort_values("id").reset_index(drop=True), check_dtype=False)


def test_series_matches_single_window_reference(spark):
    """The chunked computation equals the direct per-municipality window definition."""
    rnd = random.Random(11)
    rows = []
    cid = 0
    for muni in (1, 2):
        for trap in range(3):
            d = datetime.date(2022, 12, 1)
            for _ in range(40):
                d += datetime.timedelta(days=rnd.choice([1, 2, 3]))
                cid += 1
                rows.append((cid, muni * 10 + trap, d, rnd.choice([0, 0, 1, 2, None])))
                if rnd.random() < 0.1:  # a sheet keyed twice under a new id
                    cid += 1
                    rows.append((cid, muni * 10 + trap, d, rows[-1][3]))
    captures = spark.createDataFrame(rows, "capture_id long, trap_id long, day date, moths long")
    traps = spark.createDataFrame([(m * 10 + t, "x", m) for m in (1, 2) for t in range(3)],
                                  "trap_id long, name string, municipality_id long")
    got = cap.capture_series(captures, traps).toPandas().set_index("capture_id").sort_index()

    rows_df = cap.capture_rows(captures, traps)
    w = Window.partitionBy("municipality_id").orderBy("day", "trap_id", "capture_id")
    p = rows_df.withColumn("s3", F.sum("moths").over(w.rowsBetween(-2, 0))).withColumn(
        "y3", F.lag("year", 3).over(w)).withColumn(
        "pressure", F.when(F.col("y3").isNull() | (F.col("y3") != F.col("year")), 0).otherwise(
            F.least(F.lit(3).cast("long"), F.col("s3"))))
    p = p.withColumn("flag", F.when(F.col("pressure") > 2, 1).otherwise(0)).withColumn(
        "label", F.when(F.lead("flag", 3).over(w).isNull(), 0).otherwise(F.max("flag").over(w.rowsBetween(0, 3))))
    ref = p.toPandas().set_index("capture_id").sort_index()
    assert got["pressure"].tolist() == ref["pressure"].tolist()
    assert got["label"].tolist() == ref["label"].tolist()


def test_capture_lags_and_label_lags(spark):
    per_day = spark.createDataFrame(
        [(1, datetime.date(2023, 1, 2) + datetime.timedelta(days=i), 2023, i % 2, 0, i) for i in range(10)],
        "municipality_id long, day date, year int, label int, pressure int, moths long")
    lags = cap.capture_lags(per_day).orderBy("day").collect()
    assert [r["lag_1"] for r in lags][:3] == [0, 1, 2]
    assert [r["lag_3"] for r in lags][:4] == [0, 0, 0, 1]
    ll = cap.label_lags(per_day).orderBy("day").collect()
    assert [r["label_5"] for r in ll] == [0, 0, 0, 0, 0, 0, 1, 0, 1, 0]
    assert [r["label_8"] for r in ll] == [0] * 8 + [0, 1]


def test_neighbours_across_small_and_large_days(spark):
    """Days of 1 to 40 rows, so that some rows see their neighbours through the day's window and others through the series'."""
    import random

    from mothcast.operators.neighbours import with_neighbours

    draw = random.Random(3)
    rows = [(s, d, i) for s in range(3) for d in range(25) for i in range(draw.choice([1, 2, 3, 12, 13, 14, 40]))]
    df = spark.createDataFrame(draw.sample(rows, len(rows)), "s int, d int, i int")
    for before, after in ((3, 3), (3, 0), (1, 2)):
        found = with_neighbours(df, ["s"], "d", ["i"], F.struct("d", "i"), before, after).collect()
        assert len(found) == len(rows)
        names = [f"nb_prev_{j}" for j in range(1, before + 1)] + [f"nb_next_{j}" for j in range(1, after + 1)]
        offsets = [*range(-1, -before - 1, -1), *range(1, after + 1)]
        for r in found:
            series = [x for x in rows if x[0] == r.s]
            at = series.index((r.s, r.d, r.i))
            for name, k in zip(names, offsets):
                expected = series[at + k][1:] if 0 <= at + k < len(series) else None
                assert r[name] == expected, (r, name)


def test_daily_maxima_of_small_and_large_days(spark):
    """They equal the maxima over all rows of the series, though only the ends of large days reach it."""
    draw = random.Random(5)
    days = [datetime.date(2022, 12, 1) + datetime.timedelta(days=2 * i) for i in range(30)]
    sizes = [(trap, day, draw.choice([1, 2, 3, 5, 6, 7, 11, 12, 13, 40])) for trap in (1, 2, 3) for day in days]
    rows = [(trap, day, draw.choice([0, 0, 0, 0, 1, 2, None])) for trap, day, n in sizes for _ in range(n)]
    captures = spark.createDataFrame([(i, *r) for i, r in enumerate(draw.sample(rows, len(rows)))],
                                     "capture_id long, trap_id long, day date, moths long")
    traps = spark.createDataFrame([(1, "a", 1), (2, "b", 1), (3, "c", 2)], "trap_id long, name string, municipality_id long")
    names = ["year", "label", "pressure", "moths"]
    expected = cap.capture_series(captures, traps).groupBy("municipality_id", "day").agg(*[F.max(c).alias(c) for c in names])
    found = cap.worst_trap_per_day(captures, traps).select(expected.columns)
    assert sorted(found.collect()) == sorted(expected.collect())


def test_tasks_hold_a_bounded_number_of_captures(spark, monkeypatch):
    monkeypatch.setattr(cap, "TASK_ROWS", 10)
    captures = spark.range(95).selectExpr("id capture_id", "id % 5 trap_id", "date_add(date'2024-05-01', int(id % 30)) day", "1L moths")
    traps = spark.range(5).selectExpr("id trap_id", "'x' name", "id municipality_id")
    assert cap.worst_trap_per_day(captures, traps).rdd.getNumPartitions() == 10
    assert cap.worst_trap_per_day(captures, traps).count() == 30


def test_pressure_keeps_further_columns_of_a_row(spark):
    """So that rows can be marked before they are spread, and needn't be joined with the marks again."""
    captures = spark.range(9).selectExpr("id capture_id", "1L trap_id", "date_add(date'2024-05-01', int(id)) day", "2L moths")
    traps = spark.createDataFrame([(1, "x", 7)], "trap_id long, name string, municipality_id long")
    found = cap.pressure_and_label(cap.capture_rows(captures, traps).withColumn("late", F.col("capture_id") > 6))
    assert [(r.pressure, r.late) for r in found.orderBy("capture_id").collect()] == [(0, False)] * 3 + [(3, False)] * 4 + [(3, True)] * 2
