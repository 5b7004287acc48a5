"""Jobs over the uploaded tables: the cleaner's steps one by one and end to end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkprep.functions.columns import is_numeric
from sparkprep.jobs import read_table
from sparkprep.functions.parse import parse_layout
from sparkprep.operators import (coerce, columns, drilldown, duplicates, features, missing, outliers, profile, spellings,
                                 text, validate)


def tidy_impute_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice ledger with tidy names, numeric gaps flagged and filled with the
    exact median, and exact repeated rows dropped (first by row_id kept)."""
    df = columns.standardize_columns(read_table(spark, data_dir, "invoice_ledger"))
    numeric = [f.name for f in df.schema.fields if f.name != "row_id" and is_numeric(f.dataType)]
    _, counts = missing.missing_counts(df, numeric)
    with_gaps = [c for c in numeric if counts[c] > 0]
    filled = missing.fill_medians(missing.flag_columns(df, with_gaps), with_gaps)
    return duplicates.drop_duplicate_rows(filled)


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """First ten case filings in file order, as stored."""
    return columns.preview(read_table(spark, data_dir, "case_filings"))


def preview_rows_blank(spark: SparkSession, data_dir: str) -> DataFrame:
    """First ten invoices as display text, missing values blank."""
    return columns.preview_blank(read_table(spark, data_dir, "invoice_ledger"))


def standardize_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Old and new header names of the invoice ledger."""
    return columns.column_name_report(spark, read_table(spark, data_dir, "invoice_ledger"))


def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps per case-filings column and the fill the standard cleaner uses."""
    return missing.missing_report(spark, read_table(spark, data_dir, "case_filings"))


def flag_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing.flag_missing(read_table(spark, data_dir, "case_filings"))


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing.impute_median(read_table(spark, data_dir, "case_filings"))


def impute_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing.impute_constant(read_table(spark, data_dir, "case_filings"))


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing.impute_mode(read_table(spark, data_dir, "score_sheets"))


def fill_forward_backward(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing.fill_forward_backward(read_table(spark, data_dir, "invoice_ledger"))


def impute_missing_live(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing.impute_missing(read_table(spark, data_dir, "invoice_ledger"), "live")


def impute_missing_alt(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing.impute_missing(read_table(spark, data_dir, "invoice_ledger"), "alt")


def drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicates.drop_duplicate_rows(read_table(spark, data_dir, "case_filings"))


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicates.duplicate_report(spark, read_table(spark, data_dir, "case_filings"))


def key_duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated identifier values in case filings after exact repeats are removed."""
    df = columns.standardize_columns(read_table(spark, data_dir, "case_filings"))
    deduped = duplicates.drop_duplicate_rows(df)
    return duplicates.key_duplicate_audit(spark, deduped)



def approx_median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing.approx_median_fills(spark, read_table(spark, data_dir, "case_filings"))


def strip_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    return coerce.strip_currency(read_table(spark, data_dir, "invoice_ledger"))


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice ledger with money marks removed from total_price, then numbers recovered."""
    df = read_table(spark, data_dir, "invoice_ledger")
    df = df.withColumn("total_price", coerce.strip_marks(df["total_price"]))
    return coerce.coerce_numeric(df)


def coerce_boolean(spark: SparkSession, data_dir: str) -> DataFrame:
    return coerce.coerce_boolean(read_table(spark, data_dir, "invoice_ledger"))


def coerce_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return coerce.coerce_dates(read_table(spark, data_dir, "invoice_ledger"))


def conversion_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why each text column of the case filings becomes a number, boolean or date, or stays text."""
    return coerce.conversion_decisions(spark, read_table(spark, data_dir, "case_filings"))


def correct_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return coerce.correct_types(read_table(spark, data_dir, "invoice_ledger"))


def profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_table(spark, read_table(spark, data_dir, "case_filings"))


def detect_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.detect_column_types(spark, read_table(spark, data_dir, "score_sheets"))


def date_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.date_likeness(spark, read_table(spark, data_dir, "case_filings"))


def column_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.column_profile(spark, read_table(spark, data_dir, "score_sheets"))


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_distinct_profile(spark, read_table(spark, data_dir, "case_filings"))


def trim_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.trim_text(read_table(spark, data_dir, "case_filings"))


def title_case(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.title_case(read_table(spark, data_dir, "case_filings"))


def map_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.map_synonyms(read_table(spark, data_dir, "invoice_ledger"))


def standardization_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.standardization_report(spark, read_table(spark, data_dir, "invoice_ledger"))


def outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return outliers.outlier_report(spark, read_table(spark, data_dir, "case_filings"))


def cap_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return outliers.cap_outliers(read_table(spark, data_dir, "case_filings"))


def approx_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    return outliers.approx_outlier_fences(spark, read_table(spark, data_dir, "case_filings"))


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.date_parts(read_table(spark, data_dir, "invoice_ledger"))


def days_between(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.days_between(read_table(spark, data_dir, "invoice_ledger"))


def quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.quantile_bins(read_table(spark, data_dir, "case_filings"))


def bin_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_table(spark, data_dir, "case_filings")
    return features.bin_ranges(spark, features.quintile_edges(df, features.binnable_columns(df)))


def approx_quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.approx_quantile_bins(spark, read_table(spark, data_dir, "case_filings"))


def mixed_type_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate.mixed_type_audit(spark, read_table(spark, data_dir, "invoice_ledger"))


def negative_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate.negative_value_audit(spark, read_table(spark, data_dir, "invoice_ledger"))


def date_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start dates (read day-first as the type step does) after their end dates."""
    df = read_table(spark, data_dir, "invoice_ledger")
    df = df.withColumn("start_date", parse_layout(df["start_date"], "d/M/yyyy"))
    return validate.date_order_audit(spark, df)


def suggest_value_merges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values of the score sheets that are one value spelled differently."""
    return spellings.suggest_value_merges(read_table(spark, data_dir, "score_sheets"))


def revenue_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue of the invoice ledger to follow trends and drill down."""
    return drilldown.revenue_drilldown(read_table(spark, data_dir, "invoice_ledger"))
