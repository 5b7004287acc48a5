"""Reference SQL (DuckDB dialect) for cleaning jobs whose output columns are fixed
for these tables; views are named after the tables.  The test suite runs
each job and its SQL and compares them."""

CASE_COLUMNS = ("case_id, term, case_name, petitioner, hearing_date, issue_area, decision_type, direction, "
                "majority_votes, minority_votes, chief_justice, case_status, courtroom, duration_days, "
                "victim_count, state, district")

DROP_DUPLICATE_ROWS_SQL = f"""
SELECT min(row_id) AS row_id, {CASE_COLUMNS}
FROM case_filings GROUP BY ALL
"""

PREVIEW_ROWS_SQL = "SELECT * FROM case_filings ORDER BY row_id LIMIT 10"

IMPUTE_CONSTANT_SQL = """
SELECT row_id, coalesce(case_id, 'Unknown') AS case_id, term, coalesce(case_name, 'Unknown') AS case_name,
       coalesce(petitioner, 'Unknown') AS petitioner, coalesce(hearing_date, 'Unknown') AS hearing_date,
       coalesce(issue_area, 'Unknown') AS issue_area, coalesce(decision_type, 'Unknown') AS decision_type,
       coalesce(direction, 'Unknown') AS direction, majority_votes, minority_votes,
       coalesce(chief_justice, 'Unknown') AS chief_justice, coalesce(case_status, 'Unknown') AS case_status,
       courtroom, duration_days, victim_count, coalesce(state, 'Unknown') AS state,
       coalesce(district, 'Unknown') AS district
FROM case_filings
"""

IMPUTE_MEDIAN_SQL = """
WITH m AS (SELECT median(term::DOUBLE) AS m_term, median(majority_votes::DOUBLE) AS maj,
                  median(minority_votes::DOUBLE) AS mnr,
                  median(CASE WHEN isnan(courtroom) THEN NULL ELSE courtroom END) AS court,
                  median(CASE WHEN isnan(duration_days) THEN NULL ELSE duration_days END) AS dur,
                  median(CASE WHEN isnan(victim_count) THEN NULL ELSE victim_count END) AS vic
           FROM case_filings)
SELECT row_id, case_id, coalesce(case_filings.term::DOUBLE, m.m_term) AS term, case_name, petitioner, hearing_date,
       issue_area, decision_type, direction, coalesce(majority_votes::DOUBLE, m.maj) AS majority_votes,
       coalesce(minority_votes::DOUBLE, m.mnr) AS minority_votes, chief_justice, case_status,
       coalesce(CASE WHEN isnan(courtroom) THEN NULL ELSE courtroom END, m.court) AS courtroom,
       coalesce(CASE WHEN isnan(duration_days) THEN NULL ELSE duration_days END, m.dur) AS duration_days,
       coalesce(CASE WHEN isnan(victim_count) THEN NULL ELSE victim_count END, m.vic) AS victim_count,
       state, district
FROM case_filings, m
"""

TIDY_IMPUTE_DEDUP_SQL = """
WITH m AS (SELECT median(cust_code::DOUBLE) AS cc, median(net_revenue) AS nr FROM invoice_ledger),
f AS (
  SELECT row_id, invoice_no, coalesce(cust_code::DOUBLE, m.cc) AS cust_code, total_price,
         coalesce(net_revenue, m.nr) AS net_revenue, issued_at, start_date, end_date, is_open, priority,
         country, dept, gender, cust_code IS NULL AS cust_code_was_missing,
         net_revenue IS NULL AS net_revenue_was_missing
  FROM invoice_ledger, m)
SELECT min(row_id) AS row_id, invoice_no, cust_code, total_price, net_revenue, issued_at, start_date, end_date,
       is_open, priority, country, dept, gender, cust_code_was_missing, net_revenue_was_missing
FROM f GROUP BY ALL
"""

NEGATIVE_VALUE_AUDIT_SQL = """
SELECT 'net_revenue' AS "column", count_if(net_revenue < 0) AS negative_count
FROM invoice_ledger HAVING count_if(net_revenue < 0) > 0
"""

DATE_PARTS_SQL = """
SELECT *,
       CAST(year(issued_at) AS INTEGER) AS issued_at_year, CAST(month(issued_at) AS INTEGER) AS issued_at_month,
       CAST(quarter(issued_at) AS INTEGER) AS issued_at_quarter, CAST(day(issued_at) AS INTEGER) AS issued_at_day,
       CAST(isodow(issued_at) - 1 AS INTEGER) AS issued_at_day_of_week,
       CAST(year(end_date) AS INTEGER) AS end_date_year, CAST(month(end_date) AS INTEGER) AS end_date_month,
       CAST(quarter(end_date) AS INTEGER) AS end_date_quarter, CAST(day(end_date) AS INTEGER) AS end_date_day,
       CAST(isodow(end_date) - 1 AS INTEGER) AS end_date_day_of_week
FROM invoice_ledger
"""

DAYS_BETWEEN_SQL = """
SELECT *, CAST(floor(epoch_us(issued_at - end_date) / 86400000000.0) AS BIGINT) AS days_between_issued_at_end_date
FROM invoice_ledger
"""

OUTLIER_REPORT_SQL = """
WITH v AS (
  SELECT 'term' AS col, term::DOUBLE AS x FROM case_filings
  UNION ALL SELECT 'majority_votes', majority_votes::DOUBLE FROM case_filings
  UNION ALL SELECT 'minority_votes', minority_votes::DOUBLE FROM case_filings
  UNION ALL SELECT 'courtroom', courtroom FROM case_filings
  UNION ALL SELECT 'duration_days', duration_days FROM case_filings
  UNION ALL SELECT 'victim_count', victim_count FROM case_filings),
q AS (SELECT col, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3, count(x) AS n
      FROM v WHERE x IS NOT NULL AND NOT isnan(x) GROUP BY col HAVING count(x) >= 10),
f AS (SELECT col, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.col AS "column", count_if(v.x < f.lo OR v.x > f.hi) AS outlier_count, f.lo AS lower_bound,
       f.hi AS upper_bound, f.q1, f.q3, f.iqr, 'IQR' AS method
FROM f JOIN v ON v.col = f.col
GROUP BY f.col, f.lo, f.hi, f.q1, f.q3, f.iqr HAVING count_if(v.x < f.lo OR v.x > f.hi) > 0
"""

KEY_DUPLICATE_AUDIT_SQL = f"""
WITH d AS (SELECT DISTINCT {CASE_COLUMNS} FROM case_filings)
SELECT 'case_id' AS "column",
       count(*) - count(DISTINCT case_id) - max(CASE WHEN case_id IS NULL THEN 1 ELSE 0 END) AS duplicate_count
FROM d
"""

PROFILE_TABLE_SQL = """
SELECT count(*) AS row_count, 17 AS column_count, count(*) * 17 AS total_cells,
       ['term', 'majority_votes', 'minority_votes', 'courtroom', 'duration_days', 'victim_count']
         AS numeric_columns,
       ['case_id', 'case_name', 'petitioner', 'hearing_date', 'issue_area', 'decision_type', 'direction',
        'chief_justice', 'case_status', 'state', 'district'] AS text_columns,
       CAST([] AS VARCHAR[]) AS datetime_columns
FROM case_filings
"""

STREAM_MISSING_COUNTS_SQL = """
UNPIVOT (
  SELECT count(*) AS rows_seen,
         count_if(case_id IS NULL) AS case_id, count_if(term IS NULL) AS term,
         count_if(case_name IS NULL) AS case_name, count_if(petitioner IS NULL) AS petitioner,
         count_if(hearing_date IS NULL) AS hearing_date, count_if(issue_area IS NULL) AS issue_area,
         count_if(decision_type IS NULL) AS decision_type, count_if(direction IS NULL) AS direction,
         count_if(majority_votes IS NULL) AS majority_votes, count_if(minority_votes IS NULL) AS minority_votes,
         count_if(chief_justice IS NULL) AS chief_justice, count_if(case_status IS NULL) AS case_status,
         count_if(courtroom IS NULL OR isnan(courtroom)) AS courtroom,
         count_if(duration_days IS NULL OR isnan(duration_days)) AS duration_days,
         count_if(victim_count IS NULL OR isnan(victim_count)) AS victim_count,
         count_if(state IS NULL) AS state, count_if(district IS NULL) AS district
  FROM case_filings)
ON case_id, term, case_name, petitioner, hearing_date, issue_area, decision_type, direction, majority_votes,
   minority_votes, chief_justice, case_status, courtroom, duration_days, victim_count, state, district
INTO NAME "column" VALUE missing_count
"""

STREAM_MISSING_COUNTS_SQL = f"""
SELECT "column", rows_seen, missing_count,
       round_even(100.0 * missing_count / rows_seen, 2) AS missing_percentage
FROM ({STREAM_MISSING_COUNTS_SQL})
"""

CLEANING_SQL = {
    "drop_duplicate_rows": DROP_DUPLICATE_ROWS_SQL,
    "preview_rows": PREVIEW_ROWS_SQL,
    "impute_constant": IMPUTE_CONSTANT_SQL,
    "impute_median": IMPUTE_MEDIAN_SQL,
    "tidy_impute_dedup": TIDY_IMPUTE_DEDUP_SQL,
    "negative_value_audit": NEGATIVE_VALUE_AUDIT_SQL,
    "date_parts": DATE_PARTS_SQL,
    "days_between": DAYS_BETWEEN_SQL,
    "outlier_report": OUTLIER_REPORT_SQL,
    "key_duplicate_audit": KEY_DUPLICATE_AUDIT_SQL,
    "profile_table": PROFILE_TABLE_SQL,
    "stream_drop_duplicate_rows": DROP_DUPLICATE_ROWS_SQL,
    "stream_missing_counts": STREAM_MISSING_COUNTS_SQL,
}
