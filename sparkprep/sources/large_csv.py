"""CSV uploads of any size, read by Spark's own CSV source.

The landing folder's decoder takes a whole file into one task, which suits many
small uploads.  Here a file is split over tasks, unless a quoted value in it
spans lines: only then can a split not tell where a row begins.
"""

from __future__ import annotations

import csv
import io

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkprep.functions.columns import col
from sparkprep.functions.parse import NA_TOKENS
from sparkprep.sources.export import CSV_OPTIONS
from sparkprep.sources.landing import infer_types
from sparkprep.sources.uploads import column_names


def spans_lines(spark: SparkSession, path: str) -> bool:
    """Whether some line has an odd number of quotes, as the first line of a value that spans lines has."""
    quotes = F.length(F.regexp_replace("value", '[^"]', ""))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def first_records(spark: SparkSession, path: str, n: int = 2) -> list[list[str]]:
    """The first ``n`` records that aren't empty, or all if there are fewer, by reading only the first lines."""
    asked = 2 * n
    while True:
        lines = [r[0] for r in spark.read.text(path).head(asked)]
        csv.field_size_limit(max(csv.field_size_limit(), sum(map(len, lines)) + len(lines)))
        whole = "\n".join(lines).lstrip("\ufeff")
        found = [r for r in csv.reader(io.StringIO(whole, newline="")) if r]
        # An odd number of quotes means that the last record goes on.
        if len(lines) < asked or len(found) > n or (len(found) == n and whole.count('"') % 2 == 0):
            return found[:n]
        asked *= 4


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """A CSV file, or a folder of files with one header, as a typed table.

    Blank and repeated headers are named as for other uploads, empty fields and
    missing-value tokens are null, and types follow from all values of a column:
    integers with gaps become double.  Fields missing at the end of a row are
    null.  What the first data row has beyond the header are row labels: they
    come first in every row and are left out.  A later row with more fields
    stops the reading with an error, unless the surplus ones are empty.
    """
    reader = spark.read.options(**CSV_OPTIONS).option("multiLine", spans_lines(spark, path)).option("maxColumns", 1_000_000)
    start = first_records(spark, path)
    names, _ = column_names(start[0] if start else [])
    labels = max(0, len(start[1]) - len(names)) if len(start) > 1 else 0
    surplus = f"{max(names, default='', key=len)} surplus"
    fields = [*(f"{surplus} label {i}" for i in range(labels)), *names, surplus]
    schema = T.StructType([T.StructField(name, T.StringType()) for name in fields])
    fits = F.when(col(surplus).isNull(), True).otherwise(F.raise_error(F.lit(f"a row of {path} has more fields than its header")))
    texts = reader.option("header", True).schema(schema).csv(path).where(fits)
    present = texts.select(*[F.when(~col(name).isin(NA_TOKENS), col(name)).alias(name) for name in names])
    return infer_types(present, order_by=None, integers_with_gaps="double")
