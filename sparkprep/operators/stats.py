"""Whole-column statistics that stay distributed at any table size.

* ``exact_quantiles``: linearly interpolated quantiles (pandas' default) without
  Spark's ``percentile``, which merges every distinct value of a column into
  one buffer in one task.  A mergeable sketch (``percentile_approx``) brackets
  each wanted rank, one counting pass proves the bracket, and histogram passes
  narrow it until it holds a single value.  Only counts per bucket reach the
  driver.
* ``most_frequent``: one ``min_by`` aggregate per column after a
  ``(column, value)`` count, so a hot value is combined map-side.
* ``distinct_counts``: unpivot then group by ``(column, value)``; avoids the
  ``Expand`` that several ``count_distinct`` in one ``agg`` would build.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkprep.functions.columns import col

# Sketch accuracy for the first bracket (rank error about n / accuracy).
SKETCH_ACCURACY = 10_000
# Buckets per refinement pass.
HISTOGRAM_BUCKETS = 4_096


def clean_number(df: DataFrame, name: str) -> Column:
    """A numeric column as double with NaN read as null."""
    c = col(name).cast("double")
    dt = df.schema[name].dataType
    if isinstance(dt, (T.DoubleType, T.FloatType)):
        return F.when(~F.isnan(c), c)
    return c


def one_row(df: DataFrame, exprs: dict[str, Column]) -> dict:
    """Evaluate aggregate expressions in a single job; returns name -> value."""
    if not exprs:
        return {}
    names = list(exprs)
    row = df.agg(*[exprs[k].alias(f"_a{i}") for i, k in enumerate(names)]).first()
    return {k: row[f"_a{i}"] for i, k in enumerate(names)}


def long_form(df: DataFrame, parts: list[Column]) -> DataFrame:
    """Rows of (t, v) from a list of nullable struct(t, v) expressions."""
    if not parts:
        return df.select(F.lit(0).alias("k"), F.lit("").alias("v")).limit(0)
    wrapped = [F.struct(p.alias("x")) for p in parts]
    return df.select(F.inline(F.array(*wrapped))).where(F.col("x").isNotNull()).select("x.*")


def exact_quantiles(df: DataFrame, probs: dict[str, list[float]]) -> dict[str, list[float | None]]:
    """Exact quantiles per numeric column with linear interpolation.

    The p-quantile of n sorted values sits at zero-based position p*(n-1),
    interpolated between its neighbours; NaN counts as null.  Returns
    ``{column: [value per p]}``; values are None for a column without values.
    """
    cols = [c for c in probs if probs[c]]
    if not cols:
        return {}
    vals = {c: clean_number(df, c) for c in cols}
    delta = 3.0 / SKETCH_ACCURACY

    stats_exprs: dict[str, Column] = {}
    for i, c in enumerate(cols):
        bracket_ps = []
        for p in probs[c]:
            bracket_ps += [max(0.0, p - delta), min(1.0, p + delta)]
        stats_exprs[f"n{i}"] = F.count(vals[c])
        stats_exprs[f"lo{i}"] = F.min(vals[c])
        stats_exprs[f"hi{i}"] = F.max(vals[c])
        stats_exprs[f"ap{i}"] = F.percentile_approx(vals[c], bracket_ps, SKETCH_ACCURACY)
    st = one_row(df, stats_exprs)

    # One target per wanted rank: the two neighbours of each quantile are followed on their own.
    targets = {}
    for i, c in enumerate(cols):
        n, approx = st[f"n{i}"], st[f"ap{i}"]
        for j, p in enumerate(probs[c] if n else []):
            for rank in {math.floor(p * (n - 1)), math.ceil(p * (n - 1))}:
                targets[c, rank] = {"low": float(approx[2 * j]), "high": float(approx[2 * j + 1]), "below": None,
                                    "all": (float(st[f"lo{i}"]), float(st[f"hi{i}"]))}

    # Prove that each bracket holds its rank; widen it to all values if not.
    got = one_row(df, {f"{edge}{k}": F.count_if(vals[c] < t["low"]) if edge == "b" else F.count_if(vals[c] <= t["high"])
                       for k, ((c, _), t) in enumerate(targets.items()) for edge in "bu"})
    for k, ((_, rank), t) in enumerate(targets.items()):
        t["below"] = got[f"b{k}"]
        if not t["below"] <= rank < got[f"u{k}"]:
            t["low"], t["high"], t["below"] = *t["all"], 0

    # Cut each bracket into buckets and go on with the one that holds the rank, until that is a single value.
    while wide := [(k, key, t) for k, (key, t) in enumerate(targets.items()) if t["low"] < t["high"]]:
        parts = []
        for k, (c, _), t in wide:
            v, low, high = vals[c], t["low"], t["high"]
            # Halves first, so that no difference overflows; the end values have buckets of their own.
            share = (v / 2 - low / 2) / (high / 2 - low / 2)
            bucket = (F.when(v == low, -1).when(v == high, HISTOGRAM_BUCKETS)
                      .otherwise(F.least(F.floor(share * HISTOGRAM_BUCKETS), F.lit(HISTOGRAM_BUCKETS - 1))))
            parts.append(F.when(v.between(low, high), F.struct(F.lit(k).alias("t"), bucket.cast("int").alias("k"), v.alias("v"))))
        found: dict[int, list] = {}
        for r in (long_form(df, parts).groupBy("t", "k")
                  .agg(F.count("*").alias("n"), F.min("v").alias("low"), F.max("v").alias("high")).collect()):
            found.setdefault(r["t"], []).append((r["k"], r["n"], r["low"], r["high"]))
        for k, (_, rank), t in wide:
            for _, n, low, high in sorted(found[k]):
                if rank < t["below"] + n:
                    t["low"], t["high"] = low, high
                    break
                t["below"] += n

    result: dict[str, list[float | None]] = {}
    for i, c in enumerate(cols):
        result[c] = []
        for p in probs[c]:
            position = p * (st[f"n{i}"] - 1)
            low, high = (targets[c, r]["low"] if st[f"n{i}"] else None for r in (math.floor(position), math.ceil(position)))
            # A median between two values is their mean, which interpolation can miss by a rounding error.
            result[c].append(low if low == high else low / 2 + high / 2 if p == 0.5
                             else low + (high - low) * (position - math.floor(position)))
    return result


def sketched_quantiles(df: DataFrame, probs: dict[str, list[float]], accuracy: int) -> dict[str, list[float]]:
    """Quantiles as in ``exact_quantiles``, but from a mergeable sketch (rank error about 1 / ``accuracy``).

    The sketch is asked for both neighbours of each quantile, so that columns of few values come out exact.
    Columns without values are left out.
    """
    counts = one_row(df, {c: F.count(clean_number(df, c)) for c in probs})
    positions = {c: [p * (counts[c] - 1) for p in ps] for c, ps in probs.items() if counts[c] and ps}
    # Half a rank inside, so that rounding can't reach the next one.
    got = one_row(df, {c: F.percentile_approx(
        clean_number(df, c), [(edge(x) + 0.5) / counts[c] for x in at for edge in (math.floor, math.ceil)], accuracy)
        for c, at in positions.items()})
    return {c: [low if low == high else low + (high - low) * (x - math.floor(x))
                for x, low, high in zip(at, map(float, got[c][::2]), map(float, got[c][1::2]))]
            for c, at in positions.items()}


def exact_medians(df: DataFrame, cols: list[str]) -> dict[str, float | None]:
    """Exact median per column (mean of the two middle values for an even count)."""
    q = exact_quantiles(df, {c: [0.5] for c in cols})
    return {c: q[c][0] if c in q else None for c in cols}


def most_frequent(df: DataFrame, cols: list[str]) -> dict[str, str | None]:
    """Most frequent non-null value per column; ties go to the smallest value."""
    if not cols:
        return {}
    parts = [F.when(col(c).isNotNull(), F.struct(F.lit(i).alias("k"), col(c).alias("v")))
             for i, c in enumerate(cols)]
    counted = long_form(df, parts).groupBy("k", "v").count()
    best = counted.groupBy("k").agg(F.min_by("v", F.struct(-F.col("count"), F.col("v"))).alias("v"))
    found = {r["k"]: r["v"] for r in best.collect()}
    return {c: found.get(i) for i, c in enumerate(cols)}


def distinct_counts(df: DataFrame, exprs: dict[str, Column]) -> dict[str, int]:
    """Exact number of distinct non-null values of each expression."""
    if not exprs:
        return {}
    names = list(exprs)
    parts = [F.when(exprs[k].isNotNull(), F.struct(F.lit(i).alias("k"), exprs[k].cast("string").alias("v")))
             for i, k in enumerate(names)]
    counts = long_form(df, parts).distinct().groupBy("k").count().collect()
    found = {r["k"]: r["count"] for r in counts}
    return {k: found.get(i, 0) for i, k in enumerate(names)}


# Relative standard error of the sketch of distinct values; six of them leave no doubt.
SKETCH_ERROR = 0.05


def capped_distinct_counts(df: DataFrame, exprs: dict[str, Column], limit: int) -> dict[str, int]:
    """Distinct non-null values per expression, to be compared with ``limit``.

    A HyperLogLog sketch per column comes first.  Only columns for which it can't tell on which side of the limit
    they lie are counted exactly, so no other column is shuffled value by value.
    """
    if not exprs:
        return {}
    names = list(exprs)
    parts = [F.when(exprs[k].isNotNull(), F.struct(F.lit(i).alias("k"), exprs[k].cast("string").alias("v")))
             for i, k in enumerate(names)]
    sketched = {r["k"]: r["n"] for r in long_form(df, parts).groupBy("k")
                .agg(F.approx_count_distinct("v", SKETCH_ERROR).alias("n")).collect()}
    approx = {k: sketched.get(i, 0) for i, k in enumerate(names)}
    doubtful = {k: exprs[k] for k in names if abs(approx[k] - limit) <= 6 * SKETCH_ERROR * limit + 1}
    exact = distinct_counts(df, doubtful)
    return {k: exact.get(k, approx[k]) for k in names}
