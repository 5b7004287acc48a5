"""Clean later uploads the way an earlier one was cleaned, so that all of them stack into one table.

Cleaned on its own, each upload gets its own medians, types, fences and quintiles, even its own columns.  Here the
first upload sets them: :func:`learn` cleans it and returns its rules, plain values that can be kept as JSON, and
:func:`clean_like` applies them to any later upload in one pass, without statistics of its own.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkprep.functions.columns import (ORDER_COLUMN, append_columns, col, is_boolean, is_numeric, is_text,
                                         type_name)
from sparkprep.functions.format import display_text
from sparkprep.functions.parse import to_double
from sparkprep.operators import coerce, columns, duplicates, features, missing, outliers, stats, text
from sparkprep.plans import pipeline


def learn(df: DataFrame, order_by: str = ORDER_COLUMN) -> tuple[pipeline.CleaningResult, dict]:
    """The standard clean of ``df``, and the rules by which later uploads are cleaned alike."""
    result, tidy = pipeline.clean(df, order_by), columns.standardize_columns(df, order_by)
    medians = result.rules["medians"]
    # Numbers without gaps here may have some later.
    whole = [f.name for f in tidy.schema.fields
             if f.name != order_by and is_numeric(f.dataType) and f.name not in medians]
    return result, result.rules | {
        "columns": {f.name: f.dataType.simpleString() for f in tidy.schema.fields},
        "medians": medians | (stats.exact_medians(tidy, whole) if whole else {})}


def _read_as(df: DataFrame, name: str, kind: str) -> Column:
    """A column of ``df`` in the type it had in the first upload; null where it is lacking or can't be read so."""
    if name not in df.columns:
        return F.lit(None).cast(kind)
    found, wanted = df.schema[name].dataType, T.DataType.fromDDL(kind)
    if found == wanted:
        return col(name)
    if is_numeric(found) and is_numeric(wanted):
        return col(name).try_cast(wanted)
    shown = display_text(col(name), type_name(found))
    if is_text(wanted):
        return shown
    if is_boolean(wanted):
        return coerce.to_boolean(shown)
    if is_numeric(wanted):
        return F.coalesce(shown.try_cast(wanted), to_double(coerce.strip_marks(shown)).try_cast(wanted))
    return shown.try_cast(wanted)


def _filled(df: DataFrame, name: str, rules: dict) -> Column:
    """Gaps of numbers take the learned median, of text 'Unknown', of booleans false; dates stay empty."""
    kind, value = df.schema[name].dataType, F.when(~missing.is_missing(df, name), col(name))
    if is_numeric(kind):
        # As in the standard clean, numbers that had gaps are doubles from here on.
        kind = T.DoubleType() if name in rules["flags"] else kind
        return F.coalesce(value.cast(kind), F.lit(rules["medians"][name]).cast(kind))
    if is_text(kind):
        return F.coalesce(value, F.lit(missing.UNKNOWN))
    return F.coalesce(value, F.lit(False)) if is_boolean(kind) else value


def clean_like(df: DataFrame, rules: dict, order_by: str = ORDER_COLUMN) -> DataFrame:
    """``df`` cleaned by the rules of an earlier upload, with that upload's cleaned columns, types and order.

    Columns are matched by their tidy names.  Those that the earlier upload lacks are left out; those lacking here
    count as missing throughout.  Values beyond the earlier range get the label of the nearest quintile.
    """
    tidy = columns.standardize_columns(df, order_by)
    t = tidy.select(*[_read_as(tidy, c, kind).alias(c) for c, kind in rules["columns"].items()])
    t = t.select(*[col(c) if c == order_by else _filled(t, c, rules).alias(c) for c in t.columns],
                 *[missing.is_missing(t, c).alias(flag) for c, flag in rules["flags"].items()])
    t = duplicates.drop_duplicate_rows(t, order_by)
    t = t.withColumns({c: coerce.convert(d) for c, d in rules["types"].items()})
    t = t.withColumns(text.planned_expressions(rules["text"]))
    t = outliers.cap_outliers(t, order_by, list(rules["fences"]), bounds=rules["fences"])
    t = features.date_parts(t, order_by)
    labels = {f"{c}_category": features.label_expr(stats.clean_number(t, c), [*edges[:-1], math.inf])
              for c, edges in rules["edges"].items()}
    return append_columns(t, labels)
