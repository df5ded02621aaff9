"""The chunked prefix scan equals a brute-force running maximum."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tally.operators.scan import running_max

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 60), st.one_of(st.none(), st.integers(-50, 50))),
    min_size=0,
    max_size=40,
    unique_by=lambda r: (r[0], r[1]),
)


def brute(rows, inclusive):
    out = {}
    for key, pos, _ in rows:
        seen = [v for k, p, v in rows if k == key and v is not None and (p <= pos if inclusive else p < pos)]
        out[(key, pos)] = max(seen) if seen else None
    return out


@settings(max_examples=25, deadline=None)
@given(
    rows=rows_strategy,
    width=st.integers(1, 9),
    levels=st.integers(1, 3),
    inclusive=st.booleans(),
    adaptive=st.booleans(),
)
def test_running_max_matches_brute_force(spark, rows, width, levels, inclusive, adaptive):
    df = spark.createDataFrame(rows, "k string, pos bigint, v bigint")
    got = running_max(
        df, ["k"], "pos", F.col("v"), "m", inclusive=inclusive, width=width, levels=levels, adaptive=adaptive
    )
    result = {(r.k, r.pos): r.m for r in got.collect()}
    assert result == brute(rows, inclusive)


def test_adaptive_chunks_follow_density(spark):
    # Ids 10^8 apart: fixed-width chunks would hold one row each; adaptive ones hold ~width.
    df = spark.range(0, 4000).select(
        F.lit("k").alias("k"), (F.col("id") * 100_000_000).alias("pos"), F.col("id").alias("v")
    )
    got = running_max(df, ["k"], "pos", F.col("v"), "m", inclusive=False, width=500, adaptive=True)
    assert got.filter(F.col("m") != F.col("v") - 1).count() == 0
    assert got.filter(F.col("m").isNull()).count() == 1  # only the first row has no prior


@settings(max_examples=15, deadline=None)
@given(rows=rows_strategy, width=st.integers(1, 9), levels=st.integers(1, 2))
def test_two_maxima_in_one_scan(spark, rows, width, levels):
    from tally.operators.scan import running_maxes

    df = spark.createDataFrame(rows, "k string, pos bigint, v bigint")
    got = running_maxes(
        df,
        ["k"],
        "pos",
        [("incl", F.col("v"), True), ("excl", F.col("v") * 2, False)],
        width=width,
        levels=levels,
    )
    result = {(r.k, r.pos): (r.incl, r.excl) for r in got.collect()}
    doubled = [(k, p, None if v is None else 2 * v) for k, p, v in rows]
    want_incl, want_excl = brute(rows, True), brute(doubled, False)
    assert result == {key: (want_incl[key], want_excl[key]) for key in want_incl}
