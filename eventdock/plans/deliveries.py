"""Reports on the files that the producers deliver."""

from pyspark.sql import DataFrame, SparkSession

from eventdock.reports import deliveries
from eventdock.schema import EVENT_FIELDS
from eventdock.sources import datasets


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landing files that duplicate an earlier file's records under a different name."""
    return deliveries.find_redelivered_files(datasets.landing_files(spark, data_dir))


REDELIVERED_FILES_SQL = r"""
SELECT file_name, first(file_name) OVER alike AS original_file, len(records) AS n_records,
       (epoch_us(landed_at) - epoch_us(first(landed_at) OVER alike)) / 1e6 AS delay_sec
FROM (SELECT *, list_filter(regexp_split_to_array(body, '[\r\n]'), lambda x: x != '')[2:] AS records
      FROM landing_files WHERE ends_with(file_name, '.csv'))
WHERE len(records) > 0
WINDOW alike AS (PARTITION BY records ORDER BY landed_at, file_name)
QUALIFY row_number() OVER alike > 1
"""


def missing_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing files from the gaps in each producer run's file sequence numbers."""
    return deliveries.find_sequence_gaps(datasets.landing_files(spark, data_dir))


MISSING_LANDING_FILES_SQL = r"""
WITH seen AS (
    SELECT split_part(file_name, '/', 1) AS folder,
           try_cast(regexp_extract(file_name, '(\d+)\.csv$', 1) AS BIGINT) AS n,
           min(landed_at) AS noticed_at
    FROM landing_files
    WHERE regexp_full_match(file_name, '[^/]+/events_\d{8}_\d{6}_\d{1,9}\.csv') GROUP BY ALL
)
SELECT folder, lag(n, 1, -1) OVER (PARTITION BY folder ORDER BY n) + 1 AS first_missing,
       n - 1 AS last_missing, n - first_missing AS n_missing, noticed_at
FROM seen QUALIFY n_missing > 0
"""


def landing_header_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files whose missing or reordered header causes a load to drop or misparse records."""
    return deliveries.find_invalid_headers(datasets.landing_files(spark, data_dir))


LANDING_HEADER_FAULTS_SQL = rf"""
WITH headed AS (
    SELECT file_name, {list(EVENT_FIELDS)} AS expected,
           list_filter(regexp_split_to_array(body, '[\r\n]'),
                       lambda line: regexp_matches(line, '[^ \t\v\f]')) AS lines,
           string_split(lower(regexp_replace(lines[1], '[ \t\v\f"\x{{FEFF}}]', '', 'g')), ',')
               AS names
    FROM landing_files WHERE ends_with(file_name, '.csv')
)
SELECT file_name,
       CASE WHEN NOT list_has_any(names, expected) THEN 'missing'
            WHEN list_sort(names) = list_sort(expected) THEN 'reordered'
            ELSE 'different' END AS fault,
       if(fault = 'missing', NULL, coalesce(array_to_string(
           list_filter(expected, lambda name, n: name IS DISTINCT FROM names[n]), ','), ''))
           AS misplaced_fields,
       len(lines) - 1 AS records_read
FROM headed WHERE names != expected
"""


def unfinished_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find partial uploads, which loads ignore, and report whether a complete copy ever landed."""
    return deliveries.find_unfinished_uploads(datasets.landing_files(spark, data_dir))


UNFINISHED_UPLOADS_SQL = r"""
WITH files AS (
    SELECT *,
           regexp_extract(file_name, '(.*)/events_\d{8}_\d{6}_(\d+)\....$', ['folder', 'n']) place
    FROM landing_files
)
SELECT file_name, landed_at, strlen(body) AS n_bytes, (
    SELECT min(landed_at) FROM files finished
    WHERE ends_with(finished.file_name, '.csv') AND (
        finished.file_name[:-5] = draft.file_name[:-5]
        OR finished.place.folder = draft.place.folder
        AND try_cast(finished.place.n AS HUGEINT) = try_cast(draft.place.n AS HUGEINT))
) AS finished_at
FROM files draft WHERE ends_with(file_name, '.tmp')
"""
