"""Per-host boilerplate line removal and document quality filtering.

Uses only built-in Spark functions. Lines are shuffled as hashes, never as text.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    get,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    lower,
    map_from_entries,
    map_keys,
    map_values,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from eventdock.llm.expressions import let, once, null_to_empty, unique_column_name
from eventdock.llm.tables import broadcast_if_small, broadcast_or_salted_join, stored

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
WINDOW_WORDS = 5
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class QualityThresholds(NamedTuple):
    """Thresholds for boilerplate detection and document filtering.

    Attributes:
        max_line_documents: A line is boilerplate if it appears in more than this many of a host's
            documents.
        max_line_share: Short lines can repeat by chance, so they must also appear in more than
            this fraction of the host's documents.
        min_chars_left: A document that had lines removed is marked ``depleted`` if fewer than this
            many word characters remain.
        min_share_left: It is also marked ``depleted`` if less than this fraction of its word
            characters remains.
        min_words: A document with fewer words fails the base checks.
        max_repeat_percent: A document with a higher percentage of its words in repeated n-grams
            fails the base checks.
        short_line_chars: Maximum word characters in a short line. Each run of digits counts as one
            character.
    """

    max_line_documents: int = 5
    max_line_share: float = 0.002
    min_chars_left: int = 30
    min_share_left: float = 0.25
    min_words: int = 10
    max_repeat_percent: int = 20
    short_line_chars: int = 10


def evaluate_quality(
    docs: DataFrame,
    host_col: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add quality columns to documents with ``doc_id``, ``text`` and ``host_col``.

    - ``METRIC_COLUMNS``: metrics of the original text; see :func:`compute_text_metrics`.
    - ``base_failed``: the text is too short or too repetitive.
    - ``n_boilerplate_lines``, ``clean_text``: the number of lines removed and the remaining text.
    - ``depleted``: too little text remains after boilerplate removal.
    - ``kept``: neither ``base_failed`` nor ``depleted``.

    Line comparison ignores whitespace and case and treats all numbers as equal. Rows with the same
    host and text count as one document, so duplicate pages are left to deduplication instead of
    being stripped as boilerplate. Null text is treated as empty and fails. Null hosts are grouped
    together. Every row is returned and measured without truncation, including rows with null or
    duplicate ids. Empty input gives empty output. Existing columns with an output column's name
    are overwritten, and all others are preserved.
    """
    text = null_to_empty("text")
    key, metrics_col, removed_col = (
        unique_column_name(docs, prefix) for prefix in ("key", "own", "cut")
    )
    doc_key = struct(
        col("doc_id").alias("id"), xxhash64(host_col, text).alias("content")
    )

    lines = stored(_hash_lines(docs, doc_key, col(host_col)), "lines")
    removals = (
        broadcast_or_salted_join(
            lines,
            stored(_find_boilerplate_lines(lines, limits), "boilerplate"),
            ["line"],
            "document",
        )
        .groupBy("document")
        .agg(map_from_entries(collect_set(struct("position", "word_chars"))))
        .toDF(key, removed_col)
    )
    removals = broadcast_if_small(stored(removals, "removals"))

    metrics = col(metrics_col)
    removed = col(removed_col)
    n_words = metrics["n_words"]
    word_chars = metrics["word_chars"]
    repetitive = 100 * metrics["n_repeat_words"] > limits.max_repeat_percent * n_words
    failed = (n_words < limits.min_words) | repetitive
    chars_left = aggregate(
        map_values(removed), word_chars, lambda acc, n_chars: acc - n_chars
    )
    too_short = (chars_left < limits.min_chars_left) | (
        chars_left < limits.min_share_left * word_chars
    )
    depleted = isnotnull(removed) & too_short
    output_cols = {
        "base_failed": failed,
        "n_boilerplate_lines": coalesce(array_size(map_keys(removed)), lit(0)).cast(
            "long"
        ),
        "clean_text": when(isnull(removed), text).otherwise(
            _remove_lines(text, removed)
        ),
        "depleted": depleted,
        "kept": ~(failed | depleted),
    }
    return (
        docs.withColumn(key, doc_key)
        .withColumn(metrics_col, once(compute_text_metrics(text)))
        .join(removals, key, "left")
        .withColumns(
            {**{name: metrics[name] for name in METRIC_COLUMNS}, **output_cols}
        )
        .drop(key, metrics_col, removed_col)
    )


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of five text metrics. Words are delimited by ASCII whitespace.

    - ``n_words``, ``word_chars``: the number of words and their total length in code points.
    - ``n_symbols``: the number of characters matching ``SYMBOL``.
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: the number of words covered by a 5-gram that occurs more than once.
    """

    def build_metrics(words: Column) -> Column:
        lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
        counts = (
            size(words),
            length(concat_ws("", words)),
            regexp_count(text, lit(SYMBOL)),
            let(lines, _count_duplicates),
            when(
                size(words) > WINDOW_WORDS, _count_repeated_ngram_words(words)
            ).otherwise(0),
        )
        return struct(
            *(n.cast("long").alias(name) for name, n in zip(METRIC_COLUMNS, counts))
        )

    return let(regexp_extract_all(text, lit(WORD), 0), build_metrics)


def _hash_lines(docs: DataFrame, doc_key: Column, host: Column) -> DataFrame:
    stripped = replace(regexp_replace("text", r"[\x09\x0B-\x0D]", ""), lit(" "))
    normalized = regexp_replace(lower("line"), "[0-9]+", "0")
    return (
        docs.select(doc_key.alias("document"), xxhash64(host).alias("host"), "text")
        .select(
            "document",
            "host",
            posexplode(split(stripped, "\n")).alias("position", "line"),
        )
        .filter(col("line") != "")
        .withColumns({"word_chars": length("line"), "line": normalized})
        .withColumns(
            {"compared_chars": length("line"), "line": xxhash64("host", "line")}
        )
    )


def _find_boilerplate_lines(lines: DataFrame, limits: QualityThresholds) -> DataFrame:
    """Return the hashes of boilerplate lines.

    The distinct counts shuffle by document first, so large hosts and common lines don't cause skew.
    """
    n_documents = count_distinct("document.content")
    host_counts = lines.groupBy("host").agg(n_documents.alias("in_host"))
    line_counts = lines.groupBy("host", "line", "compared_chars").agg(
        n_documents.alias("with_line")
    )
    repeated = line_counts.filter(col("with_line") > limits.max_line_documents)
    host_counts = host_counts.filter(col("in_host") > limits.max_line_documents)
    is_short = col("compared_chars") <= limits.short_line_chars
    is_coincidental = is_short & (
        col("with_line") <= limits.max_line_share * col("in_host")
    )
    return (
        broadcast_or_salted_join(
            repeated, stored(host_counts, "hosts"), ["host"], "line"
        )
        .filter(~is_coincidental)
        .select("line")
    )


def _remove_lines(text: Column, removed: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        positions = array_except(sequence(lit(0), size(lines) - 1), map_keys(removed))
        return array_join(transform(positions, lambda i: lines[i]), "\n")

    return let(split(text, "\n"), join_remaining)


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count words in repeated n-grams, finding candidates by hash and verifying them by text."""

    def ngram_at(start: Column) -> Column:
        text = concat_ws(" ", *(words[start + k] for k in range(WINDOW_WORDS)))
        return struct(text.alias("words"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(WINDOW_WORDS)),
        )
        return aggregate(new_word_counts, lit(0), lambda acc, n: acc + n)

    def count_from_hashes(hashes: Column) -> Column:
        packed = transform(
            hashes, lambda value, i: shiftleft(value.cast("long"), 32) + i
        )
        candidates = _filter_duplicate_keys(packed, lambda value: shiftright(value, 32))
        starts = transform(
            candidates, lambda value: value.bitwiseAND(2**31 - 1).cast("int")
        )
        repeated = _filter_duplicate_keys(
            transform(starts, ngram_at), lambda ngram: ngram["words"]
        )
        n_covered = let(sort_array(repeated["start"]), count_covered_words)
        return when(_count_duplicates(hashes) > 0, n_covered).otherwise(0)

    return let(_window_hashes(words), count_from_hashes)


def _window_hashes(words: Column) -> Column:
    """Hash each word 5-gram by combining pairs of shorter n-gram hashes (n = 1, 2, 4, 5)."""

    def extend_ngrams(step: int, hashes: Column) -> Column:
        n_ngrams = size(hashes) - step
        heads = F.slice(hashes, 1, n_ngrams)
        tails = F.slice(hashes, step + 1, n_ngrams)
        return zip_with(heads, tails, lambda head, tail: F.hash(head, tail))

    hashes, width = transform(words, lambda word: F.hash(word)), 1
    while step := min(width, WINDOW_WORDS - width):
        hashes, width = let(hashes, partial(extend_ngrams, step)), width + step
    return hashes


def _filter_duplicate_keys(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the values whose key occurs more than once. Sorting them must order them by key."""

    def keep_duplicates(sorted_values: Column) -> Column:
        def has_duplicate(value: Column, i: Column) -> Column:
            prev_key, next_key = (key(get(sorted_values, i + k)) for k in (-1, 1))
            return (key(value) == prev_key) | (key(value) == next_key)

        return F.filter(sorted_values, has_duplicate)

    return let(sort_array(values), keep_duplicates)
