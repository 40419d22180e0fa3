"""Differential tests against plain-Python models written from the definitions."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mothcast.functions import degree_days, generation

L, U = 10.1, 34.4


def _model(x, n, method):
    if x is None or n is None:
        return 0.0
    s = x - n
    if x > U and n > U:
        v = U - L
    elif x < L and n < L:
        v = 0.0
    elif x <= U and n < L:
        v = (x + n - 2 * L) / 2 if method == "default" else ((x + n - 2 * L) / 2 if s == 0 else (x - L) ** 2 / (2 * s))
    elif x <= U and n >= L:
        if method == "default":
            v = x - L if s == 0 else (x - L) ** 2 / (2 * s)
        else:
            v = (x + n - 2 * L) / 2
    elif x > U and n < L:
        if method == "default":
            v = (x + n - 2 * L - (x - U) ** 2 / s) / 2
        else:
            v = ((x - L) ** 2 - (x - U) ** 2) / (2 * s)
    else:
        if method == "default":
            v = ((x - L) ** 2 - (x - U) ** 2) / (2 * s)
        else:
            v = (x + n - 2 * L) / 2 if s == 0 else (x + n - 2 * L - (x - U) ** 2 / s) / 2
    return max(0.0, v)


temps = st.one_of(st.none(), st.integers(min_value=-150, max_value=450).map(lambda t: t / 10))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(temps, temps), min_size=1, max_size=300))
def test_degree_days_match_model(spark, pairs):
    df = spark.createDataFrame(pairs, "x double, n double")
    got = df.select(degree_days(F.col("x"), F.col("n")).alias("d"),
                    degree_days(F.col("x"), F.col("n"), "triangle").alias("t")).collect()
    for (x, n), r in zip(pairs, got):
        assert abs(r["d"] - _model(x, n, "default")) < 1e-9, (x, n)
        assert abs(r["t"] - _model(x, n, "triangle")) < 1e-9, (x, n)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=40000), min_size=1, max_size=200))
def test_generation_matches_model(spark, tenths):
    df = spark.createDataFrame([(t,) for t in tenths], "a long")
    got = [r[0] for r in df.select(generation(F.col("a"))).collect()]
    assert got == [(t - 1000) // 6000 + 1 if t >= 1000 else 0 for t in tenths]
