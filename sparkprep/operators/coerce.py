"""Type correction of text columns: money text, numbers, booleans and dates.

Each operator scores every text column in one aggregate (all layouts and
tests together), then converts the winners in one projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.functions.columns import ORDER_COLUMN, col, is_text
from sparkprep.functions.parse import (DATE_LAYOUTS, FALSE_TOKENS, TRUE_TOKENS, is_decimal,
                                       is_integer_literal, parse_layout, to_double)
from sparkprep.functions.text import unicode_trim
from sparkprep.operators import stats

CURRENCY_PATTERN = "[$£€,]"
LAYOUT_NAMES = [name for name, _, _ in DATE_LAYOUTS]


def _text_cols(df: DataFrame, order_by: str, cols: list[str] | None) -> list[str]:
    if cols is not None:
        return cols
    return [f.name for f in df.schema.fields if f.name != order_by and is_text(f.dataType)]


def currency_columns(df: DataFrame, order_by: str = ORDER_COLUMN, cols: list[str] | None = None,
                     sample: int | None = 100) -> list[str]:
    """Text columns with a currency mark or comma among their first ``sample``
    non-null values in ``order_by`` order (``sample=None``: among all values).

    Instead of ranking each column's values, one aggregate finds the first
    row holding a mark, and a second counts the non-null values before it:
    the mark is inside the sample when fewer than ``sample`` precede it.
    """
    cols = _text_cols(df, order_by, cols)
    if not cols:
        return []
    order = col(order_by)
    first_mark = stats.one_row(df, {c: F.min(F.when(col(c).rlike(CURRENCY_PATTERN), order)) for c in cols})
    marked = [c for c in cols if first_mark[c] is not None]
    if sample is None or not marked:
        return marked
    before = stats.one_row(df, {c: F.count_if(col(c).isNotNull() & (order < F.lit(first_mark[c])))
                                for c in marked})
    return [c for c in marked if before[c] < sample]


def strip_marks(c: Column) -> Column:
    return F.regexp_replace(c, CURRENCY_PATTERN, "")


def strip_currency(df: DataFrame, order_by: str = ORDER_COLUMN, cols: list[str] | None = None,
                   sample: int | None = 100) -> DataFrame:
    """Remove '$', '£', '€' and ',' from text columns that show them early on."""
    marked = currency_columns(df, order_by, cols, sample)
    return df.withColumns({c: strip_marks(col(c)) for c in marked}) if marked else df


def _numeric_scores(df: DataFrame, exprs: dict[str, Column]) -> dict[str, dict]:
    aggs = {"__rows": F.count(F.lit(1))}
    for c, e in exprs.items():
        aggs["all", c] = F.count(e)
        aggs[f"ok_{c}"] = F.count_if(is_decimal(e))
        # Integers beyond bigint count as decimals, so that none is lost.
        aggs[f"int_{c}"] = F.count_if(is_integer_literal(e) & unicode_trim(e).try_cast("bigint").isNotNull())
    got = stats.one_row(df, aggs)
    rows = got["__rows"]
    return {c: {"rows": rows, "non_null": got["all", c], "parsed": got[f"ok_{c}"],
                "integers": got[f"int_{c}"]} for c in exprs}


def _numeric_target(s: dict, min_ratio: float) -> str | None:
    """'bigint', 'double' or None (stay text) from a column's numeric scores."""
    if s["non_null"] == 0 or s["parsed"] / s["non_null"] < min_ratio:
        return None
    if s["integers"] == s["non_null"] == s["rows"]:
        return "bigint"
    return "double"


def _to_number(e: Column, target: str) -> Column:
    if target == "bigint":
        return unicode_trim(e).try_cast("bigint")
    return to_double(e)


def coerce_numeric(df: DataFrame, order_by: str = ORDER_COLUMN, cols: list[str] | None = None,
                   min_ratio: float = 0.5) -> DataFrame:
    """Text columns where at least ``min_ratio`` of values are decimal literals
    become numbers: bigint when every value is an integer and none is null,
    else double.  Values that do not parse become null."""
    cols = _text_cols(df, order_by, cols)
    scores = _numeric_scores(df, {c: col(c) for c in cols})
    out = {}
    for c in cols:
        target = _numeric_target(scores[c], min_ratio)
        if target:
            out[c] = _to_number(col(c), target)
    return df.withColumns(out) if out else df


def _boolean_scores(df: DataFrame, cols: list[str]) -> dict[str, bool]:
    """True for columns whose non-null values are all yes/no tokens (lower-cased,
    not trimmed) and that have between 1 and 10 distinct raw values."""
    tokens = TRUE_TOKENS + FALSE_TOKENS
    got = stats.one_row(df, {("other", c): F.count_if(col(c).isNotNull() & ~F.lower(col(c)).isin(tokens)) for c in cols}
                        | {("all", c): F.count(col(c)) for c in cols})
    candidates = [c for c in cols if got["other", c] == 0 and got["all", c] > 0]
    distinct = stats.distinct_counts(df, {c: col(c) for c in candidates})
    return {c: c in candidates and 1 <= distinct[c] <= 10 for c in cols}


def to_boolean(c: Column) -> Column:
    low = F.lower(c)
    return F.when(low.isin(TRUE_TOKENS), F.lit(True)).when(low.isin(FALSE_TOKENS), F.lit(False))


def coerce_boolean(df: DataFrame, order_by: str = ORDER_COLUMN, cols: list[str] | None = None) -> DataFrame:
    """Text columns holding only yes/no style tokens become booleans."""
    cols = _text_cols(df, order_by, cols)
    ok = _boolean_scores(df, cols)
    out = {c: to_boolean(col(c)) for c in cols if ok[c]}
    return df.withColumns(out) if out else df


def date_layout_counts(df: DataFrame, cols: list[str]) -> dict[str, tuple[int, dict[str, int]]]:
    """Per column, its non-null values and how many of them are dates in each layout."""
    aggs = {}
    for c in cols:
        aggs["all", c] = F.count(col(c))
        for layout in LAYOUT_NAMES:
            aggs[layout, c] = F.count(parse_layout(col(c), layout))
    got = stats.one_row(df, aggs)
    return {c: (got["all", c], {layout: got[layout, c] for layout in LAYOUT_NAMES}) for c in cols}


def date_layout_choice(df: DataFrame, cols: list[str], min_ratio: float) -> dict[str, tuple[str, float] | None]:
    """Per column, the first layout that reads at least ``min_ratio`` of its values, with the share it reads."""
    return {c: next(((layout, n / non_null) for layout, n in counts.items() if non_null and n / non_null >= min_ratio),
                    None)
            for c, (non_null, counts) in date_layout_counts(df, cols).items()}


def coerce_dates(df: DataFrame, order_by: str = ORDER_COLUMN, cols: list[str] | None = None,
                 min_ratio: float = 0.5) -> DataFrame:
    """Text columns where the first layout to parse at least ``min_ratio`` of
    values wins; the column becomes midnight timestamps in that layout."""
    cols = _text_cols(df, order_by, cols)
    choice = date_layout_choice(df, cols, min_ratio)
    out = {c: parse_layout(col(c), found[0]) for c, found in choice.items() if found}
    return df.withColumns(out) if out else df


def convert(decision: dict) -> Column:
    """The conversion that a decision of :func:`plan_types` stands for."""
    c = col(decision["column"])
    if decision["to"] == "boolean":
        return to_boolean(c)
    if decision["to"] == "timestamp":
        return parse_layout(c, decision["layout"])
    return _to_number(strip_marks(c) if decision["marks"] else c, decision["to"])


def plan_types(df: DataFrame, order_by: str = ORDER_COLUMN, cols: list[str] | None = None,
               sample: int | None = 100, min_ratio: float = 0.5) -> list[dict]:
    """Decide each text column's new type: number (with money marks removed
    when the early values show them), else boolean, else date, else none.

    Returns one decision per converted column: ``{"column", "to", "expr", "rate"}``, ``rate``
    being the share of values that could be converted, for numbers whether money ``marks`` are removed,
    and for dates their ``layout``.
    """
    cols = _text_cols(df, order_by, cols)
    if not cols:
        return []
    marked = set(currency_columns(df, order_by, cols, sample))
    candidates = {c: strip_marks(col(c)) if c in marked else col(c) for c in cols}
    num = _numeric_scores(df, candidates)
    decisions = {}
    rest = []
    for c in cols:
        target = _numeric_target(num[c], min_ratio)
        if target:
            decisions[c] = {"column": c, "to": target, "expr": _to_number(candidates[c], target),
                            "rate": num[c]["parsed"] / num[c]["non_null"], "marks": c in marked}
        else:
            rest.append(c)
    boolean = _boolean_scores(df, rest) if rest else {}
    dates_for = [c for c in rest if not boolean[c]]
    for c in rest:
        if boolean[c]:
            decisions[c] = {"column": c, "to": "boolean", "expr": to_boolean(col(c)), "rate": 1.0}
    choice = date_layout_choice(df, dates_for, min_ratio) if dates_for else {}
    for c, found in choice.items():
        if found:
            layout, rate = found
            decisions[c] = {"column": c, "to": "timestamp", "expr": parse_layout(col(c), layout),
                            "layout": layout, "rate": rate}
    return [decisions[c] for c in cols if c in decisions]


def correct_types(df: DataFrame, order_by: str = ORDER_COLUMN, cols: list[str] | None = None,
                  sample: int | None = 100, min_ratio: float = 0.5) -> DataFrame:
    """The cleaner's type step: numbers first, then booleans, then dates."""
    plan = plan_types(df, order_by, cols, sample, min_ratio)
    return df.withColumns({d["column"]: d["expr"] for d in plan}) if plan else df


def conversion_decisions(spark: SparkSession, df: DataFrame, order_by: str = ORDER_COLUMN,
                         cols: list[str] | None = None, sample: int | None = 100,
                         min_ratio: float = 0.5) -> DataFrame:
    """Per text column and candidate type, how many values convert, and whether the type step picks it.

    Candidates are tried in the order number, boolean, then each date layout; the first one accepted
    is chosen.  A column without values has no rate and no choice.
    """
    cols = _text_cols(df, order_by, cols)
    marked = set(currency_columns(df, order_by, cols, sample))
    numbers = _numeric_scores(df, {c: strip_marks(col(c)) if c in marked else col(c) for c in cols})
    tokens = stats.one_row(df, {c: F.count_if(F.lower(col(c)).isin(TRUE_TOKENS + FALSE_TOKENS)) for c in cols})
    boolean, layouts = _boolean_scores(df, cols), date_layout_counts(df, cols)
    rows = []
    for c in cols:
        n, open_choice = numbers[c]["non_null"], True
        tried = [("number", numbers[c]["parsed"], n > 0 and numbers[c]["parsed"] / n >= min_ratio),
                 ("boolean", tokens[c], boolean[c])]
        tried += [(layout, k, n > 0 and k / n >= min_ratio) for layout, k in layouts[c][1].items()]
        for candidate, converted, accepted in tried:
            rows.append((c, candidate, n, converted, 100 * converted / n if n else None, open_choice and accepted))
            open_choice = open_choice and not accepted
    return spark.createDataFrame(rows, "column string, candidate string, non_null bigint, converted bigint, "
                                       "conversion_rate double, chosen boolean")
