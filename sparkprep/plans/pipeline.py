"""The cleaner end to end, as a chain of the library's operators.

``clean`` runs the standard preset (the order the service has always used);
``clean_extended`` runs the extended preset.  Each step aggregates the
statistics it needs over all eligible columns at once and applies one
projection; the table is checkpointed to the shared folder after
de-duplication, the last change in row count, so the later steps' several
statistics passes do not recompute the imputation and de-duplication.
"""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.functions.columns import ORDER_COLUMN, col, is_datetime, is_numeric, is_text, is_timestamp, type_name
from sparkprep.operators import (coerce, columns, duplicates, features, missing, outliers, stats, text,
                                 validate)
from sparkprep.session import shared_dir

LOG_SCHEMA = "seq int, step string, column string, action string, details string"
REPORT_SCHEMA = "section string, column string, measure string, number double, text string"

#: What each step of the standard cleaner does, for readers of its report.
METHODOLOGY = {
    "profiling": "Counts rows and columns and sorts the columns into numbers, text and dates.",
    "column_renaming": "Names become lower case, with runs of letters and digits joined by underscores.",
    "missing_values": "A flag column marks every gap. Numbers take the median, text 'Unknown', booleans false; "
                      "dates stay empty.",
    "duplicates": "Of rows equal in every column, the first stays.",
    "type_corrections": "Text becomes a number or date if at least half of its values convert, and a boolean if all do.",
    "standardization": "Text is trimmed; columns of at most 50 values get title case, unless they hold abbreviations, "
                       "and one spelling for known synonyms.",
    "outliers": "Values more than 1.5 interquartile ranges outside the quartiles are set to that limit.",
    "feature_engineering": "Dates gain year, month, quarter, day and weekday; numbers of more than 10 values gain "
                           "quintile labels.",
    "validation": "Text columns that mix numbers, booleans, dates and text are listed.",
}


@dataclass
class CleaningResult:
    """The cleaned table, its audit log and report sections."""
    table: DataFrame
    log: list[tuple[str, str | None, str, dict]] = field(default_factory=list)
    report: dict = field(default_factory=dict)
    #: Figures by section and column.
    figures: dict[tuple[str, str], dict] = field(default_factory=dict)
    #: The table before text was standardized, and the expressions that do it.
    text_step: tuple[DataFrame, dict] | None = None
    #: What the steps decided, as plain values (see ``plans.learned``).
    rules: dict[str, dict] = field(default_factory=dict)

    def log_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(i, step, col, action, json.dumps(details, default=str))
                for i, (step, col, action, details) in enumerate(self.log, start=1)]
        return spark.createDataFrame(rows, LOG_SCHEMA)


def _checkpoint(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def clean(df: DataFrame, order_by: str = ORDER_COLUMN) -> CleaningResult:
    """The standard cleaner: profile, tidy names, flag and fill gaps, drop
    repeats, fix types, standardize text, cap outliers, derive date parts and
    quintile labels, and audit mixed kinds."""
    res = CleaningResult(df)
    spark, figures = df.sparkSession, res.figures
    data_cols = [c for c in df.columns if c != order_by]
    n_rows = df.count()
    res.report["original_shape"] = (n_rows, len(data_cols))
    res.log.append(("profiling", None, "profile_complete", {"rows": n_rows, "columns": len(data_cols)}))
    for f in df.schema.fields:
        kind = ("numeric" if is_numeric(f.dataType) else "categorical" if is_text(f.dataType)
                else "date" if is_datetime(f.dataType) else None)
        if kind and f.name != order_by:
            figures["profiling", f.name] = {"kind": kind}

    for _, old, new in columns.plan_column_names(df.columns, order_by):
        if old != new:
            res.log.append(("column_standardization", old, "renamed", {"new_name": new}))
            figures["column_renaming", old] = {"new_name": new}
    t = columns.standardize_columns(df, order_by)

    cols = [c for c in t.columns if c != order_by]
    _, gaps = missing.missing_counts(t, cols)
    with_gaps = [c for c in cols if gaps[c] > 0]
    types = {f.name: f.dataType for f in t.schema.fields}
    numeric_gaps = [c for c in with_gaps if is_numeric(types[c])]
    medians = stats.exact_medians(t, numeric_gaps) if numeric_gaps else {}
    flagged = missing.flag_columns(t, with_gaps)
    for c, flag in zip(with_gaps, flagged.columns[len(t.columns):]):
        method, fill = missing.fill_method(types[c], medians.get(c))
        res.log.append(("missing_values", c, "added_missing_flag", {"flag_column": flag}))
        res.log.append(("missing_values", c, f"imputed_with_{method}", {"missing_count": gaps[c], "fill_value": fill}))
        figures["missing_values", c] = {
            "missing_count": gaps[c], "missing_percentage": missing.round_half_even(100 * gaps[c] / n_rows),
            "method": method, "fill_value": fill, "flag_column": flag}
    t = flagged
    fills = {}
    for c in numeric_gaps:
        v = stats.clean_number(t, c)
        fills[c] = F.coalesce(v, F.lit(medians[c]).cast("double")) if medians[c] is not None else v
    for c in with_gaps:
        if is_text(types[c]):
            fills[c] = F.coalesce(col(c), F.lit(missing.UNKNOWN))
        elif types[c].simpleString() == "boolean":
            fills[c] = F.coalesce(col(c), F.lit(False))
    t = t.withColumns(fills) if fills else t

    deduped = _checkpoint(duplicates.drop_duplicate_rows(t, order_by))
    kept = deduped.count()
    res.log.append(("duplicates", None, "removed_duplicates", {"count": n_rows - kept}))
    figures["duplicates", "all"] = {"full_row_duplicates": n_rows - kept, "rows_after_dedup": kept}

    plan = coerce.plan_types(deduped, order_by)
    before = {f.name: type_name(f.dataType) for f in deduped.schema.fields}
    for d in plan:
        action = {"bigint": "converted_to_numeric", "double": "converted_to_numeric",
                  "boolean": "converted_to_boolean", "timestamp": "converted_to_datetime"}[d["to"]]
        change = {"from": before[d["column"]], "to": d["to"]}
        figures["type_corrections", d["column"]] = change
        details = change | {"conversion_rate": f"{100 * d['rate']:.1f}%"}
        if "layout" in d:
            details["format"] = d["layout"]
        res.log.append(("type_correction", d["column"], action, details))
    t = deduped.withColumns({d["column"]: d["expr"] for d in plan}) if plan else deduped

    exprs, text_plan = text.standardize_expressions(t, order_by)
    matched = text.synonym_counts(t, [c for c in exprs if text_plan[c]["small"]])
    for c, counts in matched.items():
        for canonical, n in counts.items():
            spellings = [s for s, value in text.SYNONYMS.items() if value == canonical]
            res.log.append(("standardization", c, "normalized_values",
                            {"standard_value": canonical, "variants": spellings, "count_affected": n}))
        figures["standardization", c] = {f"matched_{canonical}": n for canonical, n in counts.items()}
    res.text_step = t, exprs
    # Materialize once: the later statistics passes would otherwise re-run
    # every conversion and text expression on each scan.
    t = _checkpoint(t.withColumns(exprs) if exprs else t)

    t, capped = outliers.cap_where_needed(t, order_by)
    for c, b in capped.items():
        found = {"outlier_count": b["count"], "lower_bound": b["lower"], "upper_bound": b["upper"],
                 "q1": b["q1"], "q3": b["q3"], "iqr": b["iqr"]}
        res.log.append(("outliers", c, "capped_outliers", found))
        figures["outliers", c] = found

    stamps = [f.name for f in t.schema.fields if f.name != order_by and is_timestamp(f.dataType)]
    width = len(t.columns)
    t = features.date_parts(t, order_by, stamps)
    parts = t.columns[width:]
    for i, c in enumerate(stamps):
        n = len(parts) // len(stamps)
        res.log.append(("feature_engineering", c, "extracted_date_components", {"new_columns": parts[i * n:(i + 1) * n]}))
        figures["feature_engineering", c] = {"date_parts": n}
    edges, width = features.quintile_edges(t, features.binnable_columns(t, order_by)), len(t.columns)
    t = features.quantile_bins(t, order_by, edges=edges)
    for (c, e), label_column in zip(edges.items(), t.columns[width:]):
        ranges = {label: {"min": low, "max": high} for label, low, high in zip(features.LABELS, e, e[1:])}
        res.log.append(("feature_engineering", c, "created_categories", {"new_column": label_column, "bins": ranges}))
        figures["feature_engineering", c] = {f"edge_{i}": edge for i, edge in enumerate(e)}

    res.rules = {"medians": medians, "flags": dict(zip(with_gaps, flagged.columns[len(types):])),
                 "types": {d["column"]: {k: v for k, v in d.items() if k != "expr"} for d in plan},
                 "text": text_plan, "fences": capped, "edges": edges}

    mixed = validate.mixed_type_audit(spark, t, order_by).collect()
    for r in mixed:
        res.log.append(("validation", r["column"], "mixed_types_detected", {"kinds": list(r["kinds"])}))
    for position, c in enumerate((c for c in t.columns if c != order_by), start=1):
        figures["validation", c] = {"position": position}

    res.table = t
    res.report["mixed_types"] = {r["column"]: list(r["kinds"]) for r in mixed}
    res.report["cleaned_rows"] = kept
    return res


def full_report(result: CleaningResult, order_by: str = ORDER_COLUMN) -> dict[str, dict[str, dict]]:
    """Every figure of a standard clean, as section -> column -> measure.

    What concerns the whole table stands under the column ``all``.  Distinct text values are counted
    here, so that cleaning without a report does not pay for them.
    """
    rows, width = result.report["original_shape"]
    kept, cleaned_width = result.report["cleaned_rows"], len([c for c in result.table.columns if c != order_by])
    sections: dict[str, dict[str, dict]] = {"summary": {"all": {
        "original_rows": rows, "original_columns": width, "cleaned_rows": kept, "cleaned_columns": cleaned_width,
        "rows_removed": rows - kept, "columns_added": cleaned_width - width}}}
    sections |= {section: {} for section in METHODOLOGY}
    for (section, column), measures in result.figures.items():
        sections[section][column] = dict(measures)
    table, exprs = result.text_step
    distinct = stats.distinct_counts(table, {("before", c): col(c) for c in exprs} | {("after", c): e for c, e in exprs.items()})
    for c in exprs:
        before, after = distinct["before", c], distinct["after", c]
        sections["standardization"][c] = {"unique_values_before": before, "unique_values_after": after,
                                          "values_consolidated": before - after,
                                          **sections["standardization"].get(c, {})}
    return sections


def report_rows(spark: SparkSession, sections: dict[str, dict[str, dict]]) -> DataFrame:
    """A report as one row per figure: numbers in ``number``, all else in ``text``."""
    rows = [(section, column, measure, *((None, value) if value is None or isinstance(value, str) else (float(value), None)))
            for section, found in sections.items() for column, measures in found.items()
            for measure, value in measures.items()]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def report_json(result: CleaningResult, sections: dict[str, dict[str, dict]]) -> str:
    """The report as one document, with mixed columns, the log and what each step does."""
    log = [{"step": step, "column": column, "action": action, "details": details}
           for step, column, action, details in result.log]
    return json.dumps({**sections, "mixed_types": result.report["mixed_types"], "transformation_log": log,
                       "methodology": METHODOLOGY}, ensure_ascii=False, default=str)


def clean_extended(df: DataFrame, order_by: str = ORDER_COLUMN) -> CleaningResult:
    """The extended cleaner: median, carry-over and most-frequent fills
    without flags, key audit, all-or-nothing numbers, day gaps and
    revenue and date-order checks."""
    res = CleaningResult(df)
    spark = df.sparkSession
    t = columns.standardize_columns(df, order_by)
    t = missing.impute_missing(t, "alt", order_by)
    t = _checkpoint(duplicates.drop_duplicate_rows(t, order_by))
    res.report["key_duplicates"] = [r.asDict() for r in duplicates.key_duplicate_audit(spark, t, order_by).collect()]
    plan = coerce.plan_types(t, order_by, min_ratio=1.0)
    t = t.withColumns({d["column"]: d["expr"] for d in plan}) if plan else t
    remaining = [f.name for f in t.schema.fields if f.name != order_by and is_text(f.dataType)]
    choice = coerce.date_layout_choice(t, remaining, min_ratio=1e-12) if remaining else {}
    dates = {c: coerce.parse_layout(col(c), found[0]) for c, found in choice.items() if found}
    t = t.withColumns(dates) if dates else t
    exprs, _ = text.standardize_expressions(t, order_by, protected=[])
    t = _checkpoint(t.withColumns(exprs) if exprs else t)
    t, _ = outliers.cap_where_needed(t, order_by)
    t = features.date_parts(t, order_by)
    t = features.days_between(t, order_by)
    t = features.quantile_bins(t, order_by)
    res.report["mixed_types"] = [r.asDict() for r in validate.mixed_type_audit(spark, t, order_by).collect()]
    res.report["negative_values"] = [r.asDict() for r in validate.negative_value_audit(spark, t).collect()]
    res.report["date_order"] = [r.asDict() for r in validate.date_order_audit(spark, t, order_by).collect()]
    res.table = t
    return res


def result_summary(spark: SparkSession, original: DataFrame, result: CleaningResult,
                   order_by: str = ORDER_COLUMN, run_at: dt.datetime | None = None) -> DataFrame:
    """The headline numbers: shape before and after, rows removed, columns added."""
    rows, cols = result.report["original_shape"]
    cleaned_rows = result.report["cleaned_rows"]
    cleaned_cols = len([c for c in result.table.columns if c != order_by])
    stamp = F.localtimestamp() if run_at is None else F.lit(run_at.isoformat(sep=" ")).cast("timestamp_ntz")
    return spark.range(1).select(
        F.lit(rows).cast("bigint").alias("original_rows"), F.lit(cols).cast("int").alias("original_columns"),
        F.lit(cleaned_rows).cast("bigint").alias("cleaned_rows"),
        F.lit(cleaned_cols).cast("int").alias("cleaned_columns"),
        F.lit(rows - cleaned_rows).cast("bigint").alias("rows_removed"),
        F.lit(cleaned_cols - cols).cast("int").alias("columns_added"),
        stamp.cast("timestamp_ntz").alias("run_at"))
