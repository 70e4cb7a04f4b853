"""Delivery checks for duplicate files, missing files, incomplete uploads and invalid headers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    coalesce,
    col,
    concat,
    floor,
    get,
    lit,
    lower,
    octet_length,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    struct,
    when,
)

from eventdock.functions.times import seconds_between
from eventdock.operators.ordered import Ordering, with_previous
from eventdock.operators.skew import with_group_totals
from eventdock.schema import EVENT_FIELDS
from eventdock.workspace import truncate_lineage

# Captures the producer run's folder and the file's sequence number within that run.
_NUMBERED_FILE_PATTERN = r"\A([^/]+)/events_[0-9]{8}_[0-9]{6}_([0-9]{1,9})\.csv\z"
_FILES_PER_BLOCK = 10_000


def find_redelivered_files(files: DataFrame) -> DataFrame:
    """Find files that duplicate an earlier file's records, ignoring headers and line endings.

    Files are compared by a SHA-256 digest of all their records, so no file content is shuffled.
    """
    # Normalize to one line feed around and between records so identical records hash the same.
    line_feed = lit("\n")
    after_header = regexp_replace("body", r"\A[\r\n]*[^\r\n]*", "")
    records = regexp_replace(concat(after_header, line_feed), r"[\r\n]+", line_feed)
    n_records = (
        octet_length("records") - octet_length(replace("records", line_feed)) - 1
    )
    digests = truncate_lineage(
        files.filter(col("file_name").endswith(".csv"))
        .withColumn("records", records)
        .select(
            "file_name",
            "landed_at",
            sha2("records", 256).alias("digest"),
            n_records.cast("bigint").alias("n_records"),
        )
    ).filter(col("n_records") > 0)

    earliest_file = F.min(struct("landed_at", "file_name"))
    return (
        with_group_totals(digests, ["digest"], "file_name", original=earliest_file)
        .filter(col("file_name") != col("original.file_name"))
        .select(
            "file_name",
            col("original.file_name").alias("original_file"),
            "n_records",
            seconds_between("original.landed_at", "landed_at").alias("delay_sec"),
        )
    )


def find_sequence_gaps(files: DataFrame) -> DataFrame:
    """Find gaps in each producer run's file sequence numbers, and when each became detectable."""
    folder, seq_no = (
        regexp_extract("file_name", _NUMBERED_FILE_PATTERN, group) for group in (1, 2)
    )
    received_files = (
        files.filter(col("file_name").rlike(_NUMBERED_FILE_PATTERN))
        .groupBy(folder.alias("folder"), seq_no.try_cast("bigint").alias("number"))
        .agg(F.min("landed_at").alias("noticed_at"))
    )
    number = col("number")
    first_missing = col("first_missing")
    run_ordering = Ordering(["folder"], ["number"], floor(number / _FILES_PER_BLOCK))
    return (
        with_previous(received_files, run_ordering)
        .withColumn("first_missing", coalesce(col("previous.number") + 1, lit(0)))
        .filter(first_missing < number)
        .select(
            "folder",
            "first_missing",
            (number - 1).alias("last_missing"),
            (number - first_missing).alias("n_missing"),
            "noticed_at",
        )
    )


def find_invalid_headers(files: DataFrame) -> DataFrame:
    """Find completed files whose first line is not the expected header.

    The loader skips that line and maps fields by position, so it cannot detect these errors. If the
    header is ``missing``, the first record is dropped. If it is ``reordered`` or otherwise
    ``different``, the ``misplaced_fields`` are read from the wrong position. The comparison ignores
    quotes, case, whitespace and byte order marks.
    """
    first_line = regexp_extract("body", r"\A\s*([^\r\n]*)", 1)
    header_names = split(lower(regexp_replace(first_line, r'[\s"\x{FEFF}]', "")), ",")
    expected = lit(list(EVENT_FIELDS))
    has_header = arrays_overlap("names", expected)
    header_error = (
        when(~has_header, "missing")
        .when(sort_array("names") == sort_array(expected), "reordered")
        .otherwise("different")
    )
    misplaced = F.filter(
        expected, lambda name, index: ~name.eqNullSafe(get("names", index))
    )
    n_lines = regexp_count("body", lit(r"\S[^\r\n]*"))
    return (
        files.filter(col("file_name").endswith(".csv") & col("body").rlike(r"\S"))
        .withColumn("names", header_names)
        .filter(col("names") != expected)
        .select(
            "file_name",
            header_error.alias("fault"),
            when(has_header, array_join(misplaced, ",")).alias("misplaced_fields"),
            (n_lines - 1).cast("bigint").alias("records_read"),
        )
    )


def find_unfinished_uploads(files: DataFrame) -> DataFrame:
    """Return each ``.tmp`` file with the earliest landing time of its matching ``.csv``, if any.

    Producers put a new timestamp in the file name on retry, so numbered files are matched by folder
    and sequence number. All other files are matched by stem.
    """
    file_name = col("file_name")
    stem = regexp_replace(file_name, r"\.(csv|tmp)\z", "")
    upload_key = regexp_replace(stem, r"/events_[0-9]{8}_[0-9]{6}_0*([0-9]+)\z", "//$1")
    temp_files = files.filter(file_name.endswith(".tmp")).select(
        file_name,
        "landed_at",
        octet_length("body").cast("bigint").alias("n_bytes"),
        upload_key.alias("upload"),
    )
    finished = files.filter(file_name.endswith(".csv")).groupBy(
        upload_key.alias("upload")
    )
    finished = finished.agg(F.min("landed_at").alias("finished_at"))
    return temp_files.join(finished, "upload", "left").drop("upload")
