"""DuckDB reference queries for the ``arrivals`` jobs."""

from quayload.queries.common_sql import FILE_FORMAT, NOTIFICATIONS_CTE, TABLE_NAME

FILE_MANIFEST = f"""
SELECT bucket, object_key, count(*) OVER (PARTITION BY bucket, object_key) AS upload_count, file_id, size_bytes,
    coalesce(content_type, 'unknown') AS content_type, last_modified, {FILE_FORMAT} AS file_format
FROM landing_files
QUALIFY row_number() OVER (PARTITION BY bucket, object_key ORDER BY last_modified DESC, file_id DESC) = 1"""

PARSE_FILE_EVENTS = f"WITH {NOTIFICATIONS_CTE} SELECT * FROM notices"

ROUTE_FILES = rf"""
WITH parts AS (
    SELECT *, lower(regexp_extract(object_key, '[^/.][^/]*(\.[^./]*)$', 1)) AS extension, {TABLE_NAME} AS table_name,
        trim(lower(regexp_replace(regexp_replace(table_name, '([a-z])([A-Z])', '\1_\2', 'g'), '[^A-Za-z0-9]+', '_',
            'g')), '_')
            AS words
    FROM landing_files)
SELECT file_id, extension, table_name, nullif(regexp_replace(words, '^(\d)', 'c_\1'), '') AS safe_name,
    's3://' || bucket || '/' || object_key AS raw_uri, 'arc/' || substr(object_key, 5) AS archive_key,
    'ddl/' || table_name || '.sql' AS ddl_key, extension IN ('.csv', '.json', '.parquet') AS is_supported
FROM parts"""

RECONCILE_ARRIVALS = f"""
WITH {NOTIFICATIONS_CTE},
uploaded AS (SELECT bucket, object_key, count(*) AS uploads FROM landing_files GROUP BY ALL),
announced AS (SELECT bucket, object_key, count(*) AS announcements FROM notices GROUP BY ALL)
SELECT bucket, object_key, coalesce(uploads, 0) AS upload_count, coalesce(announcements, 0) AS notice_count,
    CASE WHEN uploads IS NULL THEN 'no_file' WHEN announcements IS NULL THEN 'unannounced'
         WHEN uploads = announcements THEN 'matched' ELSE 'count_differs' END AS finding
FROM uploaded FULL JOIN announced USING (bucket, object_key)"""

REDELIVERED_FILES = """
WITH contents AS (
    SELECT file_id, list((record_no, payload) ORDER BY record_no) AS content,
        count(*) FILTER (record_no <> 0) AS record_count
    FROM csv_records GROUP BY file_id HAVING record_count > 0)
SELECT file_id, first_value(file_id) OVER (PARTITION BY content ORDER BY last_modified, file_id) AS original_file_id,
    record_count
FROM contents JOIN landing_files USING (file_id)
QUALIFY file_id <> original_file_id"""

DRAIN_LANDING_ZONE = f"""
WITH {NOTIFICATIONS_CTE},
sizes AS (
    SELECT file_id, 'csv' AS file_format, count(*) AS size FROM csv_records GROUP BY file_id
    UNION ALL SELECT file_id, 'json', count(*) FROM json_lines GROUP BY file_id
    UNION ALL SELECT file_id, 'parquet', count(*) FROM employee_feed GROUP BY file_id),
uploads AS (
    SELECT *, {FILE_FORMAT} AS file_format, {FILE_FORMAT} IS NOT NULL AND EXISTS (
        SELECT 1 FROM notices
        WHERE notices.bucket = upload.bucket AND notices.object_key = upload.object_key AND sent_at >= last_modified
    ) AS is_archived
    FROM landing_files upload)
SELECT bucket, object_key, count(*) AS upload_count, count(*) FILTER (is_archived) AS archived_uploads,
    coalesce(sum(size) FILTER (is_archived), 0)::BIGINT AS archived_records,
    CASE WHEN count(file_format) = 0 THEN 'unsupported' WHEN archived_uploads = 0 THEN 'unannounced'
         WHEN archived_uploads < upload_count THEN 'newer_upload' ELSE 'removable' END AS verdict,
    CASE WHEN verdict = 'removable' THEN last(size_bytes ORDER BY last_modified, file_id) ELSE 0 END AS removable_bytes
FROM uploads LEFT JOIN sizes USING (file_id, file_format) GROUP BY bucket, object_key"""
