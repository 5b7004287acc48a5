"""Set-based catalog queries over accounts, datasets, reports and cleaned versions.

Every per-owner count aggregates first and joins afterwards, so an owner with
a large share of the catalog is combined map-side instead of being joined
row by row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkprep.operators.ranking import with_position

DATASET_COLUMNS = ["id", "user_id", "file", "file_name", "uploaded_at", "is_processed",
                   "parent_dataset_id", "status"]
#: Letters in a run by which searches find records.
PIECE = 3
ACTIONS = ["view", "clean", "result", "download", "delete"]

MISSING_SECTION_SCHEMA = ("struct<missing_values: map<string, struct<missing_count: bigint, "
                          "missing_percentage: double, method: string>>>")


def owner_activity(accounts: DataFrame, datasets: DataFrame, reports: DataFrame) -> DataFrame:
    """Per account: datasets owned, processed, pending, and reports; zero when none."""
    ds = datasets.groupBy("user_id").agg(F.count(F.lit(1)).alias("total_datasets"),
                                         F.count_if(F.col("is_processed")).alias("processed_datasets"))
    rp = reports.groupBy("user_id").agg(F.count(F.lit(1)).alias("total_reports"))
    out = (accounts.select(F.col("id").alias("user_id"))
           .join(ds, "user_id", "left").join(rp, "user_id", "left"))
    zero = F.lit(0).cast("bigint")
    return out.select(
        "user_id",
        F.coalesce("total_datasets", zero).alias("total_datasets"),
        F.coalesce("processed_datasets", zero).alias("processed_datasets"),
        (F.coalesce("total_datasets", zero) - F.coalesce("processed_datasets", zero)).alias("pending_datasets"),
        F.coalesce("total_reports", zero).alias("total_reports"))


def list_owner_datasets(datasets: DataFrame) -> DataFrame:
    """Every dataset labelled Processed or Pending, numbered per owner by id descending."""
    labelled = datasets.select(
        "id", "user_id", "file_name", "uploaded_at",
        F.when(F.col("is_processed"), F.lit("Processed")).otherwise(F.lit("Pending")).alias("state"))
    return with_position(labelled, ["user_id"], [("id", True)])


def lookup_requested_datasets(datasets: DataFrame, requests: DataFrame) -> DataFrame:
    """Datasets requested by their own owner, each once (a semi join)."""
    asked = requests.select(F.col("dataset_id").alias("id"), "user_id")
    return datasets.join(asked, ["id", "user_id"], "left_semi")


def _all_terms(terms: list[str], fields: list[Column]) -> Column:
    """Every term occurs, ignoring case, in at least one of the fields."""
    def any_field(term: str) -> Column:
        return reduce(lambda a, b: a | b,
                      [F.coalesce(F.lower(f).contains(term.lower()), F.lit(False)) for f in fields])
    return reduce(lambda a, b: a & b, [any_field(t) for t in terms], F.lit(True))


def matching_datasets(datasets: DataFrame, accounts: DataFrame, terms: list[str], processed: bool | None,
                      since: str | None, until: str | None) -> DataFrame:
    """Datasets matching every term in file name or owner e-mail, within the upload window and processed flag."""
    ds = datasets
    if processed is not None:
        ds = ds.where(F.col("is_processed") == F.lit(processed))
    if since is not None:
        ds = ds.where(F.col("uploaded_at") >= F.lit(since).cast("timestamp_ntz"))
    if until is not None:
        ds = ds.where(F.col("uploaded_at") < F.lit(until).cast("timestamp_ntz"))
    owners = accounts.select(F.col("id").alias("user_id"), "email")
    joined = ds.join(owners, "user_id", "left")
    hits = joined.where(_all_terms(terms, [F.col("file_name"), F.col("email")]))
    return hits.select("id", "file_name", "email", "uploaded_at", "is_processed")


def search_datasets(datasets: DataFrame, accounts: DataFrame, **search) -> DataFrame:
    """The datasets that :func:`matching_datasets` finds, newest first."""
    return with_position(matching_datasets(datasets, accounts, **search), [], [("uploaded_at", True), ("id", True)])


def search_reports(reports: DataFrame, accounts: DataFrame, terms: list[str], since: str | None,
                   until: str | None) -> DataFrame:
    """Reports whose owner's e-mail contains every term, within the window, newest first."""
    rp = reports
    if since is not None:
        rp = rp.where(F.col("created_at") >= F.lit(since).cast("timestamp_ntz"))
    if until is not None:
        rp = rp.where(F.col("created_at") < F.lit(until).cast("timestamp_ntz"))
    owners = accounts.select(F.col("id").alias("user_id"), "email")
    hits = (rp.join(owners, "user_id").where(_all_terms(terms, [F.col("email")]))
            .select("id", "user_id", "email", "created_at"))
    return with_position(hits, [], [("created_at", True), ("id", True)])


def search_users(accounts: DataFrame, terms: list[str]) -> DataFrame:
    """Accounts matching every term in name or e-mail, by id."""
    hits = accounts.where(_all_terms(terms, [F.col("name"), F.col("email")])).select("id", "name", "email")
    return with_position(hits, [], [("id", False)])


def _pieces(text: Column, size: int) -> Column:
    """All runs of ``size`` characters of a text; for size 0 the empty text."""
    if size == 0:
        return F.array(F.lit(""))
    starts = F.when(F.length(text) >= size, F.sequence(F.lit(1), F.length(text) - (size - 1)))
    return F.coalesce(F.transform(starts, lambda i: F.substr(text, i, F.lit(size))), F.array().cast("array<string>"))


def _pieces_of_word(word: str) -> set[str]:
    return {word[i:i + PIECE] for i in range(max(len(word) - PIECE, 0) + 1)}


def matching_records(accounts: DataFrame, datasets: DataFrame, reports: DataFrame, searches: list[str]) -> DataFrame:
    """The accounts, datasets and reports that match any number of searches, with what they are ordered by.

    A record matches a search if each of its words occurs, ignoring case, in one of the record's fields: name and
    e-mail of an account, file name and owner's e-mail of a dataset, owner's e-mail of a report.

    Records are looked up by the runs of three letters in their fields, so the plan is the same for one search and
    for thousands: each search meets only the records that hold its rarest run, and those are then read in full.
    """
    spark, owners = accounts.sparkSession, accounts.select(F.col("id").alias("user_id"), "email")

    def records(df: DataFrame, record: str, fields: list[str], at: Column, place: Column) -> DataFrame:
        return df.select(F.lit(record).alias("record"), "id", at.alias("at"), place.alias("place"),
                         F.array_compact(F.array(*[F.lower(f) for f in fields])).alias("fields"))

    catalog = (records(accounts, "account", ["name", "email"], F.lit(None).cast("timestamp_ntz"), -F.col("id"))
               .unionByName(records(datasets.join(owners, "user_id", "left"), "dataset", ["file_name", "email"],
                                    F.col("uploaded_at"), F.col("id")))
               .unionByName(records(reports.join(owners, "user_id"), "report", ["email"], F.col("created_at"), F.col("id"))))

    asked = []
    for search in dict.fromkeys(searches):
        words = search.lower().split()
        asked.append((search, words, sorted(set().union(*map(_pieces_of_word, words)) or {""})))
    sizes = sorted({len(piece) for *_, pieces in asked for piece in pieces})
    wanted = (spark.createDataFrame(asked, "search string, words array<string>, pieces array<string>")
              .select("search", "words", F.explode("pieces").alias("piece")))

    held = [_pieces(F.array_join("fields", "\n"), size) for size in sizes] or [F.array().cast("array<string>")]
    index = catalog.withColumn("piece", F.explode(F.array_distinct(F.flatten(F.array(*held)))))
    # The searches go to the records: the index holds every record once per run, so it is never shuffled.
    counts = (index.join(F.broadcast(wanted.select("piece").distinct()), "piece", "left_semi")
              .groupBy("piece").agg(F.count("*").alias("n")))
    rarest = (wanted.join(counts, "piece", "left").groupBy("search", "words")
              .agg(F.min_by("piece", F.struct(F.coalesce("n", F.lit(0)), "piece")).alias("piece")))
    matches = F.forall("words", lambda word: F.exists("fields", lambda field: F.contains(field, word)))
    return index.join(F.broadcast(rarest), "piece").where(matches).select("search", "record", "id", "at", "place")


def search_catalogs(accounts: DataFrame, datasets: DataFrame, reports: DataFrame, searches: list[str]) -> DataFrame:
    """The records that :func:`matching_records` finds: accounts by id, the others newest first, ties to the larger id."""
    hits = matching_records(accounts, datasets, reports, searches)
    return (with_position(hits, ["search", "record"], [("at", True), ("place", True)])
            .select("search", "record", "id", "position"))


def close_accounts(accounts: DataFrame, datasets: DataFrame, reports: DataFrame, cleaned: DataFrame,
                   domain: str) -> dict[str, DataFrame]:
    """What closing all accounts of a mail domain does to each catalog table.

    The tables come back with a column ``effect``: 'deleted' for closed accounts, their datasets and reports, and all
    cleaned versions of those datasets; 'unlinked', the link already set to null, for other datasets prepared from a
    deleted one and other versions cleaned by a closed account; null for the rest.
    """
    closing = F.coalesce(F.lower("email").endswith(f"@{domain.lower()}"), F.lit(False))
    closed = accounts.where(closing).select("id").distinct()
    gone = datasets.join(closed.select(F.col("id").alias("user_id")), "user_id", "left_semi").select("id").distinct()

    def affected(df: DataFrame, owner: str, owners: DataFrame, link: str | None = None,
                 linked: DataFrame | None = None) -> DataFrame:
        out = df.join(owners.select(F.col("id").alias(owner), F.lit("deleted").alias("effect")), owner, "left")
        if link is not None:
            out = out.join(linked.select(F.col("id").alias(link), F.lit("unlinked").alias("_cut")), link, "left")
            out = (out.withColumn(link, F.when(F.col("_cut").isNull(), F.col(link)))
                   .withColumn("effect", F.coalesce("effect", "_cut")))
        return out.select(*df.columns, "effect")

    return {"accounts": accounts.withColumn("effect", F.when(closing, F.lit("deleted"))),
            "datasets": affected(datasets, "user_id", closed, "parent_dataset_id", gone),
            "reports": affected(reports, "user_id", closed),
            "cleaned_datasets": affected(cleaned, "original_dataset_id", gone, "cleaned_by_id", closed)}


def request_latency(requests: DataFrame, datasets: DataFrame) -> DataFrame:
    """Per action, the time from a dataset's upload to its owner's first request, over all datasets.

    Requests by others and those before the upload don't count.  The median comes from the middle positions in
    order of delay, so no task holds all delays of an action.
    """
    owned = datasets.select(F.col("id").alias("dataset_id"), "user_id", "uploaded_at")
    waited = F.col("requested_at") - F.col("uploaded_at")
    seconds = (F.extract(F.lit("DAY"), waited) * 86400 + F.extract(F.lit("HOUR"), waited) * 3600
               + F.extract(F.lit("MINUTE"), waited) * 60 + F.extract(F.lit("SECOND"), waited)).cast("double")
    delays = (requests.join(owned, ["dataset_id", "user_id"]).where("requested_at >= uploaded_at")
              .groupBy("action", "dataset_id", "uploaded_at").agg(F.min("requested_at").alias("requested_at"))
              .select("action", "dataset_id", seconds.alias("delay")))
    placed = with_position(delays, ["action"], [("delay", False), ("dataset_id", False)])
    totals = placed.groupBy("action").agg(F.count(F.lit(1)).alias("datasets"), F.mean("delay").alias("mean_delay_seconds"),
                                          F.max("delay").alias("max_delay_seconds"))
    middle = F.abs(2 * F.col("position") - F.col("datasets") - 1) <= 1
    medians = (placed.join(totals.select("action", "datasets"), "action").where(middle)
               .groupBy("action").agg(F.mean("delay").alias("median_delay_seconds")))
    return totals.join(medians, "action").select("action", "datasets", "mean_delay_seconds", "median_delay_seconds",
                                                 "max_delay_seconds")


def deleted_dataset_ids(datasets: DataFrame, requests: DataFrame) -> DataFrame:
    """Ids named by a delete request from the dataset's own owner."""
    deletes = (requests.where(F.col("action") == "delete")
               .select(F.col("dataset_id").alias("id"), "user_id"))
    return datasets.join(deletes, ["id", "user_id"], "left_semi").select("id")


def delete_datasets_cascade(datasets: DataFrame, cleaned: DataFrame,
                            requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """New (datasets, cleaned_datasets) snapshots after owners' delete requests:
    deleted datasets and their versions go; children lose the parent link."""
    gone = deleted_dataset_ids(datasets, requests)
    kept = datasets.join(gone, "id", "left_anti")
    gone_parent = gone.select(F.col("id").alias("parent_dataset_id"), F.lit(True).alias("_gone"))
    unlinked = (kept.join(gone_parent, "parent_dataset_id", "left")
                .withColumn("parent_dataset_id",
                            F.when(F.col("_gone"), F.lit(None).cast("bigint")).otherwise(F.col("parent_dataset_id")))
                .select(*datasets.columns))
    versions = cleaned.join(gone.select(F.col("id").alias("original_dataset_id")), "original_dataset_id",
                            "left_anti").select(*cleaned.columns)
    return unlinked, versions


def latest_versions(cleaned: DataFrame) -> DataFrame:
    """Newest cleaned version per dataset (latest cleaned_at, ties to the larger id)."""
    return (cleaned.groupBy("original_dataset_id")
            .agg(F.max_by(F.struct("id", "file"), F.struct("cleaned_at", "id")).alias("_v"))
            .select(F.col("original_dataset_id").alias("dataset_id"),
                    F.col("_v.id").alias("cleaned_dataset_id"), F.col("_v.file").alias("file")))


def serve_download_requests(requests: DataFrame, datasets: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Per distinct download request: served with the newest cleaned file, or why not."""
    downloads = (requests.where(F.col("action") == "download")
                 .groupBy("request_id")
                 .agg(F.first("dataset_id").alias("dataset_id"), F.first("user_id").alias("user_id")))
    owners = datasets.select(F.col("id").alias("dataset_id"), F.col("user_id").alias("_owner"))
    joined = (downloads.join(owners, "dataset_id", "left")
              .join(latest_versions(cleaned), "dataset_id", "left"))
    found = F.col("_owner").isNotNull() & (F.col("_owner") == F.col("user_id"))
    outcome = (F.when(~F.coalesce(found, F.lit(False)), F.lit("not_found"))
               .when(F.col("cleaned_dataset_id").isNull(), F.lit("not_cleaned"))
               .otherwise(F.lit("served")))
    served = outcome == F.lit("served")
    return joined.select("request_id", "dataset_id", outcome.alias("outcome"),
                         F.when(served, F.col("cleaned_dataset_id")).alias("cleaned_dataset_id"),
                         F.when(served, F.col("file")).alias("file"))


def sync_processed_flags(datasets: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Mark every dataset with a cleaned version as processed; never unmarks."""
    has_version = cleaned.select(F.col("original_dataset_id").alias("id")).distinct() \
        .withColumn("_has", F.lit(True))
    return (datasets.join(has_version, "id", "left")
            .withColumn("is_processed", F.col("is_processed") | F.coalesce(F.col("_has"), F.lit(False)))
            .select(*datasets.columns))


def _summary_text(report: Column) -> Column:
    return F.get_json_object(report, "$.summary")


def cleaning_history_by_owner(cleaned: DataFrame, datasets: DataFrame) -> DataFrame:
    """Per owner: cleaned versions, datasets cleaned, rows removed, reports without a summary."""
    owners = datasets.select(F.col("id").alias("original_dataset_id"), "user_id")
    summary = _summary_text(F.col("cleaning_report"))
    has_summary = F.coalesce(F.trim(summary).startswith("{"), F.lit(False))
    removed = F.get_json_object(F.col("cleaning_report"), "$.summary.rows_removed").try_cast("bigint")
    return (cleaned.join(owners, "original_dataset_id")
            .groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("cleaned_versions"),
                 F.count_distinct("original_dataset_id").alias("datasets_cleaned"),
                 F.coalesce(F.sum(F.when(has_summary, F.coalesce(removed, F.lit(0)))), F.lit(0))
                 .cast("bigint").alias("rows_removed"),
                 F.count_if(~has_summary).alias("reports_without_summary")))


def catalog_integrity_audit(accounts: DataFrame, datasets: DataFrame, cleaned: DataFrame) -> DataFrame:
    """One row per link check with its number of violations.

    Datasets are scanned once: they are tagged by three joins against key
    sets (account ids, dataset ids as parents, datasets with versions) and
    all dataset checks are counted in one aggregate; cleaned versions and
    accounts are likewise counted in one pass each.
    """
    account_ids = accounts.select(F.col("id").alias("user_id")).distinct().withColumn("_owner", F.lit(True))
    parent_ids = datasets.select(F.col("id").alias("parent_dataset_id")).withColumn("_parent", F.lit(True))
    versioned = (cleaned.select(F.col("original_dataset_id").alias("id")).distinct()
                 .withColumn("_version", F.lit(True)))
    tagged = (datasets.select("id", "user_id", "parent_dataset_id", "status", "is_processed")
              .join(account_ids, "user_id", "left").join(parent_ids, "parent_dataset_id", "left")
              .join(versioned, "id", "left"))

    def has(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(False))

    dataset_checks = tagged.agg(
        F.count_if(~has("_owner")).alias("dataset_without_owner"),
        F.count_if(F.col("parent_dataset_id").isNotNull() & ~has("_parent")).alias("dangling_parent"),
        F.count_if((F.col("status") == "prepared") & F.col("parent_dataset_id").isNull())
        .alias("prepared_without_parent"),
        F.count_if((F.col("status") == "original") & F.col("parent_dataset_id").isNotNull())
        .alias("original_with_parent"),
        F.count_if(has("_version") & ~F.col("is_processed")).alias("cleaned_not_marked_processed"),
        F.count_if(F.col("is_processed") & ~has("_version")).alias("processed_without_version"))
    known = datasets.select(F.col("id").alias("original_dataset_id")).withColumn("_known", F.lit(True))
    report = F.col("cleaning_report")
    mismatch = (_summary_text(report).isNotNull()
                & ((F.get_json_object(report, "$.summary.cleaned_rows").try_cast("bigint") != F.col("rows").cast("bigint"))
                   | (F.get_json_object(report, "$.summary.cleaned_columns").try_cast("bigint")
                      != F.col("columns").cast("bigint"))))
    version_checks = (cleaned.join(known, "original_dataset_id", "left")
                      .agg(F.count_if(~has("_known")).alias("version_without_dataset"),
                           F.count_if(F.coalesce(mismatch, F.lit(False))).alias("report_shape_mismatch")))
    emails = accounts.groupBy(F.lower("email").alias("_e")).count()
    account_checks = emails.agg(F.coalesce(F.sum(F.when(F.col("count") > 1, F.col("count"))), F.lit(0))
                                .cast("bigint").alias("email_case_collision"))
    checks = ["dataset_without_owner", "dangling_parent", "prepared_without_parent", "original_with_parent",
              "cleaned_not_marked_processed", "processed_without_version", "version_without_dataset",
              "report_shape_mismatch", "email_case_collision"]
    parts = [frame.select(F.inline(F.array(*[F.struct(F.lit(name).alias("check"),
                                                      F.col(name).cast("bigint").alias("violations"))
                                             for name in names])))
             for frame, names in ((dataset_checks, checks[:6]), (version_checks, checks[6:8]),
                                  (account_checks, checks[8:]))]
    return reduce(DataFrame.unionByName, parts)


def monthly_upload_trend(datasets: DataFrame, reports: DataFrame) -> DataFrame:
    """Per calendar month: uploads, processed, prepared, active owners, reports."""
    ds = (datasets.groupBy(F.date_format("uploaded_at", "yyyy-MM").alias("month"))
          .agg(F.count(F.lit(1)).alias("uploads"), F.count_if(F.col("is_processed")).alias("processed"),
               F.count_if(F.col("status") == "prepared").alias("prepared"),
               F.count_distinct("user_id").alias("active_owners")))
    rp = reports.groupBy(F.date_format("created_at", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("reports"))
    zero = F.lit(0).cast("bigint")
    return ds.join(rp, "month", "full").select(
        "month", *[F.coalesce(c, zero).alias(c) for c in ["uploads", "processed", "prepared",
                                                          "active_owners", "reports"]])


def cleaning_report_missing_columns(cleaned: DataFrame) -> DataFrame:
    """One row per cleaned version and column of its stored missing-value section."""
    parsed = cleaned.select(F.col("id").alias("cleaned_dataset_id"), "original_dataset_id",
                            F.from_json("cleaning_report", MISSING_SECTION_SCHEMA).alias("_r"))
    return parsed.select("cleaned_dataset_id", "original_dataset_id",
                         F.explode("_r.missing_values").alias("column", "_m")).select(
        "cleaned_dataset_id", "original_dataset_id", "column",
        F.col("_m.missing_count").alias("missing_count"),
        F.col("_m.missing_percentage").alias("missing_percentage"),
        F.col("_m.method").alias("method"))


def dataset_request_counts(requests: DataFrame, datasets: DataFrame) -> DataFrame:
    """Per dataset: its owner's distinct requests by action, and the latest time."""
    # Repeated deliveries of a request are exact copies: keep one per request_id.
    once = requests.dropDuplicates(["request_id"])
    own = once.join(datasets.select(F.col("id").alias("dataset_id"), "user_id"), ["dataset_id", "user_id"],
                    "left_semi")
    return own.groupBy("dataset_id").agg(
        *[F.count_if(F.col("action") == a).alias(f"{a}s") for a in ACTIONS],
        F.max("requested_at").alias("last_requested_at")).select(
        "dataset_id", F.col("views"), F.col("cleans"), F.col("results"), F.col("downloads"), F.col("deletes"),
        "last_requested_at")
