"""Mix sources, languages and topics to target shares by raking, then sample documents.

Documents are summed to cells (source, language, topic).  Iterative
proportional fitting scales the cells' token weights to one set of target
shares after the other until all hold.  Each document is then kept with a
probability in proportion to its cell's target over its present tokens, by a
hash of its id and text, so a repeated or recovered task keeps the same
documents.  A cell whose target needs more tokens than it has is kept whole and
stays below its target.

Null categories are a category of their own.  Documents without tokens have no
weight in any share and are kept.  Rows equal in id and text are kept or left
together.  An empty table gives an empty result.  Columns of the table stay as they are; the
added ones replace columns of the same names.
"""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.session import new_work_dir, shared_dir

#: Tokens to keep, as a share of all tokens.
KEEP_SHARE = 0.5
#: Exponent on a category's present share: 1 keeps the mix, 0 makes all categories equal.
TEMPERATURE = {"source": 0.7, "lang": 0.8, "topic": 0.9}
#: Raking ends when no category is off its target by more than this share of it.
TOLERANCE = 0.01
#: Targets can't be met together if this many sweeps bring them nearer by less than this share of what was missing.
PATIENCE, PROGRESS = 6, 0.05
#: Up to so many cells their rates are broadcast; more are joined by a shuffle.
BROADCAST_CELLS = 100_000

#: Terms, in lower case, that speak for a topic, however they are written; a text without any is "general".
TOPIC_TERMS = {
    "legal": ("license", "copyright", "warranty", "all rights reserved", "licence", "lizenz", "licencia"),
    "contact": ("@", "phone", "tel.", "street", "+1", "+49"),
    "markup": ("http", "</", "{", "();", "=="),
    "promotion": ("!!", "$$", "%%", "click here", "free "),
}
#: Bytes of text to a token, as a rule of thumb.
TOKEN_BYTES = 4


def topic_of(text: Column, terms: dict[str, tuple[str, ...]] = TOPIC_TERMS) -> Column:
    """The topic whose terms take up most of the text; the earlier one in ``terms`` if two are even."""
    def candidate(covered: Column, rank: int, topic: str) -> Column:
        return F.struct(covered.alias("covered"), F.lit(rank).alias("rank"), F.lit(topic).alias("topic"))

    text = F.lower(F.coalesce(text, F.lit("")))
    found = [candidate(F.lit(0), 1, "general")]
    for rank, (topic, words) in enumerate(terms.items()):
        # To look whether a term is there takes much less time than to replace it.
        gone = [F.when(text.contains(w), F.octet_length(text) - F.octet_length(F.replace(text, F.lit(w)))).otherwise(0)
                for w in words]
        found.append(candidate(sum(gone[1:], gone[0]), -rank, topic))
    return F.array_max(F.array(*found))["topic"]


def token_weight(text: Column) -> Column:
    """Tokens of the text as estimated from its bytes, at least one if there are any."""
    return F.coalesce(F.ceil(F.octet_length(text) / TOKEN_BYTES), F.lit(0)).cast("long")


def tempered_targets(cells: DataFrame, axis: str, exponent: float) -> DataFrame:
    """Target shares (axis, target) in proportion to present shares to the power ``exponent``."""
    sums = cells.groupBy(axis).agg(F.pow(F.sum("tokens").cast("double"), exponent).alias("raised"))
    whole = sums.agg(F.sum("raised")).first()[0] or 1.0
    return sums.select(axis, (F.col("raised") / whole).alias("target"))


def given_targets(spark: SparkSession, axis: str, shares: dict[str | None, float]) -> DataFrame:
    """Target shares (axis, target) from a dictionary; None stands for missing categories."""
    whole = sum(shares.values())
    rows = [("missing" if c is None else f"={c}", share / whole) for c, share in shares.items() if share > 0]
    return spark.createDataFrame(rows, f"{axis} string, target double")


def rake(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = TOLERANCE) -> tuple[DataFrame, float]:
    """``cells`` (axes, tokens) with ``weight``, whose sums by each axis meet the axis's targets, and how far off they are.

    ``targets`` maps an axis to a table (axis, target); cells without a target are left out.  If the targets can't be
    met together, the result is the nearest fit, and the second value is above ``tolerance``.  The cells are
    saved after each sweep; read back, they are planned by their real size and not by one multiplied in every join.
    """
    fitted, gaps = cells.withColumn("weight", F.col("tokens").cast("double")), []
    folder = new_work_dir(cells.sparkSession, "raking")
    while True:
        for axis, target in targets.items():
            factor = (fitted.groupBy(axis).agg(F.sum("weight").alias("sum")).join(target, axis)
                      .select(axis, (F.col("target") / F.col("sum")).alias("factor")))
            fitted = fitted.join(factor, axis).withColumn("weight", F.col("weight") * F.col("factor")).drop("factor")
        fitted.write.parquet(f"{folder}/{len(gaps)}")
        fitted = cells.sparkSession.read.parquet(f"{folder}/{len(gaps)}")
        # After a sweep the last axis is met as far as it can be; the others show how far the fit is from settling.
        off = []
        for axis, target in targets.items():
            gap = target.join(fitted.groupBy(axis).agg(F.sum("weight").alias("sum")), axis, "left")
            off.append(gap.agg(F.max(F.abs(F.coalesce("sum", F.lit(0.0)) / F.col("target") - 1))).first()[0] or 0.0)
        gaps.append(max(off))
        stuck = len(gaps) > PATIENCE and gaps[-1] > (1 - PROGRESS) * gaps[-1 - PATIENCE]
        if gaps[-1] <= tolerance or stuck:
            return fitted, gaps[-1]


def keep_multiplier(cells: DataFrame, total: float, keep_share: float) -> float:
    """The factor on target weights at which probabilities, cut at 1, keep ``keep_share`` of all tokens."""
    steps = [keep_share * 1.2**k for k in range(64)]
    sums = cells.agg(*[F.sum(F.least(F.col("tokens"), F.col("weight") * (c * total))) for c in steps]).first()
    kept = [n or 0.0 for n in sums]
    wanted = keep_share * total
    for k in range(1, len(steps)):
        if kept[k] >= wanted:
            below, above = kept[k - 1], kept[k]
            return steps[k - 1] + (steps[k] - steps[k - 1]) * max(0.0, wanted - below) / max(above - below, 1e-12)
    return steps[-1]


def mix_documents(documents: DataFrame, keep_share: float = KEEP_SHARE, temperature: dict[str, float] = TEMPERATURE,
                  topic: Column | None = None, seed: int = 0,
                  targets: dict[str, dict[str | None, float]] | None = None) -> DataFrame:
    """Add topic, tokens, keep_probability and kept to ``documents`` (doc_id, text, source, lang).

    ``targets`` gives the wanted shares of an axis's categories (None for missing ones); categories without a share
    are left out.  Axes without targets get them from their present shares by ``temperature``.  ``topic`` replaces the
    topic found from TOPIC_TERMS.  Targets that can't be met together give a warning and the nearest mix.
    """
    shared_dir(documents.sparkSession)
    base = documents.drop("topic", "tokens", "keep_probability", "kept")
    described = base.withColumns({"topic": topic_of(F.col("text")) if topic is None else topic,
                                  "tokens": token_weight(F.col("text"))})
    axes = {f"_{axis}": F.coalesce(F.concat(F.lit("="), F.col(axis)), F.lit("missing")) for axis in temperature}
    keyed = described.withColumns(axes)
    cells = (keyed.where(F.col("tokens") > 0).groupBy(*axes).agg(F.sum("tokens").alias("tokens"))).checkpoint()
    total = float(cells.agg(F.sum("tokens")).first()[0] or 0)
    wanted = {f"_{axis}": given_targets(documents.sparkSession, f"_{axis}", targets[axis]) if axis in (targets or {})
              else tempered_targets(cells, f"_{axis}", exponent) for axis, exponent in temperature.items()}
    fitted, off = rake(cells, wanted)
    if off > TOLERANCE:
        warnings.warn(f"the target shares can't be met together: one is missed by {off:.0%} of it", stacklevel=2)
    multiplier = keep_multiplier(fitted, total, keep_share)
    rates = fitted.select(*axes, F.least(F.lit(1.0), F.col("weight") * (multiplier * total) / F.col("tokens")).alias("_rate"))
    if fitted.count() <= BROADCAST_CELLS:
        rates = F.broadcast(rates)
    chance = F.pmod(F.xxhash64("doc_id", F.lit(seed), "text"), F.lit(1 << 40)) / float(1 << 40)
    probability = F.when(F.col("tokens") == 0, 1.0).otherwise(F.coalesce("_rate", F.lit(0.0)))
    return (keyed.join(rates, list(axes), "left").withColumn("keep_probability", probability)
            .withColumn("kept", chance < F.col("keep_probability")).drop(*axes, "_rate"))
