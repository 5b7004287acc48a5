"""Exact repeated rows: removal, reporting and an identifier audit.

Rows are equal when every column except the order key is equal, null equal
to null.  Grouping on all columns uses partial (map-side) aggregation, so a
set of copies holding a large share of the table collapses inside each task
before the shuffle rather than landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.functions.columns import ORDER_COLUMN, col, cols_of
from sparkprep.operators import stats
from sparkprep.session import shared_dir

KEY_HINTS = ("id", "code", "key", "number")


def _value_columns(df: DataFrame, order_by: str) -> list[str]:
    return [c for c in df.columns if c != order_by]


def first_rows(df: DataFrame, order_by: str = ORDER_COLUMN) -> DataFrame:
    """One row per set of equal rows with its smallest key and its size."""
    return (df.groupBy(*cols_of(_value_columns(df, order_by)))
            .agg(F.min(col(order_by)).alias(order_by), F.count(F.lit(1)).alias("_copies")))


def drop_duplicate_rows(df: DataFrame, order_by: str = ORDER_COLUMN) -> DataFrame:
    """Keep the first (smallest ``order_by``) row of each set of equal rows."""
    return first_rows(df, order_by).select(*cols_of(df.columns))


def first_removed_keys(df: DataFrame, firsts: DataFrame, order_by: str = ORDER_COLUMN, n: int = 10) -> list:
    """The ``n`` smallest keys among rows that de-duplication removes: those that are no set's first row."""
    removed = df.select(col(order_by)).join(firsts.select(col(order_by)), order_by, "left_anti")
    return [r[0] for r in removed.orderBy(order_by).limit(n).collect()]


def duplicate_report(spark: SparkSession, df: DataFrame, order_by: str = ORDER_COLUMN,
                     n: int = 10) -> DataFrame:
    """One row: surplus copies, rows left after de-duplication, and the keys
    of the first ``n`` rows that would be removed, ascending."""
    firsts = first_rows(df, order_by).checkpoint(eager=True) if _has_checkpoint_dir(spark) \
        else first_rows(df, order_by).cache()
    got = stats.one_row(firsts, {"rows": F.sum("_copies"), "sets": F.count(F.lit(1))})
    total, distinct_rows = got["rows"] or 0, got["sets"]
    first_removed = first_removed_keys(df, firsts, order_by, n)
    return spark.createDataFrame(
        [(total - distinct_rows, distinct_rows, first_removed)],
        "full_row_duplicates bigint, rows_after_dedup bigint, first_removed array<bigint>")


def _has_checkpoint_dir(spark: SparkSession) -> bool:
    try:
        shared_dir(spark)
        return True
    except RuntimeError:
        return False


def key_columns(columns: list[str], order_by: str = ORDER_COLUMN) -> list[str]:
    """Columns whose (tidy) name contains an identifier hint as a substring."""
    return [c for c in columns if c != order_by and any(h in c for h in KEY_HINTS)]


def key_duplicate_audit(spark: SparkSession, deduped: DataFrame, order_by: str = ORDER_COLUMN) -> DataFrame:
    """Per identifier-like column: remaining rows minus distinct values, null
    counting as one value; only counts above zero are listed."""
    keys = key_columns(deduped.columns, order_by)
    got = stats.one_row(deduped, {"__rows": F.count(F.lit(1)),
                                  **{f"n_{c}": F.max(col(c).isNull().cast("int")) for c in keys}})
    distinct = stats.distinct_counts(deduped, {c: col(c) for c in keys})
    rows = []
    for c in keys:
        dup = got["__rows"] - distinct[c] - (got[f"n_{c}"] or 0)
        if dup > 0:
            rows.append((c, dup))
    return spark.createDataFrame(rows, "column string, duplicate_count bigint")
