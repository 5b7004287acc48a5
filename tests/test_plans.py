"""Physical-plan properties: JVM-side expressions, pushed filters, pruned reads."""

import pytest

from sparkprep.catalog import queries
from sparkprep.jobs import catalog, cleaning, read_table


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


@pytest.mark.parametrize("name", ["tidy_impute_dedup", "trim_text", "title_case", "map_synonyms", "correct_types",
                                  "cap_outliers", "quantile_bins", "date_parts", "fill_forward_backward",
                                  "preview_rows_blank"])
def test_cleaning_plans_have_no_python(spark, sf001, name):
    text = plan_text(getattr(cleaning, name)(spark, sf001))
    assert not any(node in text for node in PYTHON_NODES), name


def test_search_pushes_filters_and_prunes_columns(spark, sf001):
    df = queries.matching_datasets(read_table(spark, sf001, "datasets"), read_table(spark, sf001, "accounts"),
                                   **catalog.DATASET_SEARCH)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(is_processed), IsNotNull(uploaded_at), EqualTo(is_processed,true)" in text
    assert "parent_dataset_id" not in text.split("ReadSchema")[1].split("\n")[0]


def test_owner_counts_aggregate_before_joining(spark, sf001):
    text = plan_text(catalog.owner_activity(spark, sf001))
    assert text.count("HashAggregate") >= 2


def test_searches_over_all_catalogs_shuffle_no_records_by_letters(spark, sf001):
    # Joins of any size have to be planned without the help of small tables.
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(queries.matching_records(*(read_table(spark, sf001, name) for name in ("accounts", "datasets", "reports")),
                                                  catalog.CATALOG_SEARCHES))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # The one such join that is left takes the searches' own runs of letters and their counts.
    assert "SortMergeJoin [user_id" in text and text.count("SortMergeJoin [piece") == 1
