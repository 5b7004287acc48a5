"""Value standardization of text columns: trimming, title case, synonyms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.functions.columns import ORDER_COLUMN, col, is_text
from sparkprep.functions.text import title_case as title_expr
from sparkprep.functions.text import unicode_trim
from sparkprep.operators import stats

MAX_DISTINCT = 50

# Abbreviations that stop a column from being title-cased when any value
# contains one of them (case-sensitive substring).
PROTECTED = ["MD", "PhD", "MBA", "BSc", "MSc", "Dr.", "Prof.", "USA", "UK", "UAE", "USSR",
             "CEO", "CFO", "CTO", "HR", "IT", "PR"]

# Known spellings (trimmed, lower-cased) and their canonical value.
SYNONYMS = {
    "male": "Male", "m": "Male",
    "female": "Female", "f": "Female",
    "india": "India", "ind": "India",
    "usa": "USA", "us": "USA", "u.s.a": "USA",
}


def _text_cols(df: DataFrame, order_by: str, cols: list[str] | None) -> list[str]:
    if cols is not None:
        return cols
    return [f.name for f in df.schema.fields if f.name != order_by and is_text(f.dataType)]


def trim_text(df: DataFrame, order_by: str = ORDER_COLUMN, cols: list[str] | None = None) -> DataFrame:
    """Strip leading and trailing Unicode white space from every text value."""
    cols = _text_cols(df, order_by, cols)
    return df.withColumns({c: unicode_trim(col(c)) for c in cols}) if cols else df


def low_cardinality(df: DataFrame, cols: list[str], max_distinct: int = MAX_DISTINCT) -> dict[str, bool]:
    """Whether each column has at most ``max_distinct`` distinct trimmed values."""
    counts = stats.capped_distinct_counts(df, {c: unicode_trim(col(c)) for c in cols}, max_distinct)
    return {c: counts[c] <= max_distinct for c in cols}


def _contains_protected(c: Column, protected: list[str]) -> Column:
    out = F.lit(False)
    for word in protected:
        out = out | c.contains(word)
    return out


def plan_text(df: DataFrame, order_by: str = ORDER_COLUMN, cols: list[str] | None = None,
              max_distinct: int = MAX_DISTINCT, protected: list[str] | None = None) -> dict[str, dict]:
    """Per text column: whether it is low-cardinality and whether title case applies."""
    cols = _text_cols(df, order_by, cols)
    protected = PROTECTED if protected is None else protected
    small = low_cardinality(df, cols, max_distinct)
    guarded = [c for c in cols if small[c]] if protected else []
    hits = stats.one_row(df, {c: F.count_if(_contains_protected(unicode_trim(col(c)), protected))
                              for c in guarded})
    return {c: {"small": small[c], "title": small[c] and hits.get(c, 0) == 0} for c in cols}


def synonym(c: Column, mapping: dict[str, str] | None = None) -> Column:
    """The canonical value for a known spelling of ``c``, else ``c`` itself."""
    mapping = SYNONYMS if mapping is None else mapping
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, F.lower(unicode_trim(c))), c)


def synonym_counts(df: DataFrame, cols: list[str], mapping: dict[str, str] | None = None) -> dict[str, dict[str, int]]:
    """Per column, how many values spell each canonical value in a known way; those that none spells are left out."""
    mapping = SYNONYMS if mapping is None else mapping
    spellings: dict[str, list[str]] = {}
    for spelling, canonical in mapping.items():
        spellings.setdefault(canonical, []).append(spelling)
    got = stats.one_row(df, {(c, canonical): F.count_if(F.lower(unicode_trim(col(c))).isin(known))
                             for c in cols for canonical, known in spellings.items()})
    return {c: {canonical: got[c, canonical] for canonical in spellings if got[c, canonical]} for c in cols}


def title_case(df: DataFrame, order_by: str = ORDER_COLUMN, cols: list[str] | None = None,
               max_distinct: int = MAX_DISTINCT, protected: list[str] | None = None) -> DataFrame:
    """Trim all text; title-case low-cardinality columns free of protected words."""
    plan = plan_text(df, order_by, cols, max_distinct, protected)
    out = {}
    for c, p in plan.items():
        trimmed = unicode_trim(col(c))
        out[c] = title_expr(trimmed) if p["title"] else trimmed
    return df.withColumns(out) if out else df


def map_synonyms(df: DataFrame, order_by: str = ORDER_COLUMN, cols: list[str] | None = None,
                 mapping: dict[str, str] | None = None, max_distinct: int = MAX_DISTINCT) -> DataFrame:
    """Replace known spellings with their canonical value in low-cardinality columns."""
    cols = _text_cols(df, order_by, cols)
    small = low_cardinality(df, cols, max_distinct)
    out = {c: synonym(col(c), mapping) for c in cols if small[c]}
    return df.withColumns(out) if out else df


def standardize_expressions(df: DataFrame, order_by: str = ORDER_COLUMN, cols: list[str] | None = None,
                            mapping: dict[str, str] | None = None,
                            protected: list[str] | None = None) -> tuple[dict[str, Column], dict]:
    """The cleaner's text step as one expression per column: trim, then title
    case where allowed, then synonyms in low-cardinality columns."""
    plan = plan_text(df, order_by, cols, protected=protected)
    return planned_expressions(plan, mapping), plan


def planned_expressions(plan: dict[str, dict], mapping: dict[str, str] | None = None) -> dict[str, Column]:
    """The text step for columns that :func:`plan_text` has judged."""
    exprs = {}
    for c, p in plan.items():
        e = unicode_trim(col(c))
        if p["title"]:
            e = title_expr(e)
        if p["small"]:
            e = synonym(e, mapping)
        exprs[c] = e
    return exprs


def standardize_values(df: DataFrame, order_by: str = ORDER_COLUMN) -> DataFrame:
    exprs, _ = standardize_expressions(df, order_by)
    return df.withColumns(exprs) if exprs else df


def standardization_report(spark: SparkSession, df: DataFrame, order_by: str = ORDER_COLUMN,
                           trimmed_before: bool = False) -> DataFrame:
    """Per text column: distinct values before and after the text step."""
    exprs, _ = standardize_expressions(df, order_by)
    before = {f"b_{c}": unicode_trim(col(c)) if trimmed_before else col(c) for c in exprs}
    after = {f"a_{c}": e for c, e in exprs.items()}
    counts = stats.distinct_counts(df, before | after)
    rows = [(c, counts[f"b_{c}"], counts[f"a_{c}"], counts[f"b_{c}"] - counts[f"a_{c}"]) for c in exprs]
    return spark.createDataFrame(
        rows, "column string, unique_values_before bigint, unique_values_after bigint, values_consolidated bigint")
