"""Revenue by month, country and department, each with the month before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkprep.functions.columns import ORDER_COLUMN, cols_of
from sparkprep.functions.text import unicode_trim
from sparkprep.operators import stats
from sparkprep.operators.missing import UNKNOWN
from sparkprep.operators.text import synonym

LEVELS = ["month", "country", "dept"]
#: Spellings of countries (trimmed, in lower case) and the name they stand for.
COUNTRIES = {"india": "India", "ind": "India", "usa": "USA", "us": "USA", "u.s.a": "USA"}


def revenue_drilldown(ledger: DataFrame, order_by: str = ORDER_COLUMN) -> DataFrame:
    """Invoices and revenue at every depth: all, by month, by country and by department.

    Rows that repeat another in every column but ``order_by`` count once, missing values are 'Unknown', and columns
    below a row's depth hold 'all'.  The ledger is summed once, to its finest groups; the rest are sums of those.
    """
    def named(value: Column) -> Column:
        return F.coalesce(value, F.lit(UNKNOWN))

    rows = ledger.select(*cols_of([c for c in ledger.columns if c != order_by])).distinct()
    revenue = stats.clean_number(rows, "net_revenue")
    finest = (rows.select(named(F.substring(F.col("issued_at").cast("string"), 1, 7)).alias("month"),
                          named(synonym(unicode_trim(F.col("country")), COUNTRIES)).alias("country"),
                          named(unicode_trim(F.col("dept"))).alias("dept"), revenue.alias("revenue"))
              .groupBy(*LEVELS).agg(F.count("*").alias("invoices"), F.sum("revenue").alias("revenue"), F.count("revenue").alias("known")))
    sums = finest.rollup(*LEVELS).agg(F.grouping_id().alias("above"), *[F.sum(c).alias(c) for c in ("invoices", "revenue", "known")])
    depth = F.lit(len(LEVELS)) - F.bit_count("above")
    # A rollup over no rows still has its grand total.
    found = sums.where("invoices is not null").select(
        depth.cast("int").alias("depth"), *[F.coalesce(c, F.lit("all")).alias(c) for c in LEVELS], "invoices",
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"), (F.col("revenue") / F.nullif("known", F.lit(0))).alias("mean_revenue"))
    following = F.date_format(F.add_months(F.try_to_date(F.concat("month", F.lit("-01")), "yyyy-MM-dd"), 1), "yyyy-MM")
    before = found.select("depth", following.alias("month"), "country", "dept", F.col("revenue").alias("previous_revenue"))
    return found.join(before.where("month is not null"), ["depth", *LEVELS], "left").select(
        "depth", *LEVELS, "invoices", "revenue", "mean_revenue", "previous_revenue")
