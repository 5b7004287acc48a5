"""Reference SQL (DuckDB dialect) for the landing-folder jobs that need no file decoding."""

DUPLICATE_UPLOAD_FILES_SQL = """
SELECT arg_min(path, (modification_time, path)) AS first_path, count(*) AS copies, length,
       list_sort(list(path)) AS paths
FROM landing_files
GROUP BY content, length
HAVING count(*) >= 2
"""

LANDING_SQL = {}
