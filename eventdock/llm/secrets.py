"""Credential detection and masking using only built-in Spark functions.

A trigram index selects the candidate documents for each rule, and the rule's regular expression
then runs on those candidates. A rule without a required trigram runs on every document.
"""

from collections.abc import Sequence
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    decode,
    element_at,
    encode,
    flatten,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from eventdock.llm import trigrams
from eventdock.llm.expressions import (
    let,
    once,
    null_to_empty,
    prefix_scan,
    unique_column_name,
)
from eventdock.llm.tables import broadcast_if_small, stored

MASK = "[REDACTED]"


class SecretRule(NamedTuple):
    """A detection rule for one kind of secret.

    Attributes:
        kind: The name reported in findings.
        pattern: A Java regular expression. It must not match the empty string.
        group: The capture group containing the secret. It must end where the match ends.
        min_length: Minimum secret length. Matches with a shorter secret are dropped, and their
            text isn't searched again.
        whole_match: Whether to report the whole match, including the text before the secret.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=16),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)

# Credentials in publicly documented formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]{0,32}-----",
    ),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]+"),
    SecretRule("bearer", r"(?i)authorization: bearer ([\w.~+/=-]{16,})", group=1),
    SecretRule("url_password", r"://[^\s:/@]+:([^\s/@]+)(?=@)", group=1),
    SecretRule("github_token", r"(?<!\w)gh[opsru]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"(?<!\w)xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe_key", r"(?<!\w)[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google_key", r"(?<!\w)AIza[\w-]{35}"),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Add a ``secrets`` array of findings to documents with ``doc_id`` and ``text``.

    Each finding has ``kind``, ``start`` and ``end``. Offsets are zero-based code point positions,
    and the end is exclusive. Matches of one rule are leftmost and non-overlapping; matches of
    different rules may overlap. Findings are ordered by start, then by rule.

    ``index`` is an optional materialized :func:`trigrams.build_index` result for these documents.

    Every row is returned and scanned independently without truncation, including rows with
    duplicate ids. Null or empty text has no findings. Rows with a null id can't be indexed, so all
    rules run on them. Empty input gives empty output. An existing ``secrets`` column is
    overwritten, and all others are preserved.
    """
    queries = {rule: trigrams.trigram_query(rule.pattern) for rule in rules}
    indexed = [rule for rule in rules if queries[rule] != trigrams.MATCH_ALL]
    block_col = unique_column_name(docs, "block")
    matches_col = unique_column_name(docs, "matches")
    doc_id = col("doc_id")
    text = null_to_empty("text")

    if indexed:
        index = trigrams.build_index(docs) if index is None else index
        candidates = trigrams.search(index, [queries[rule] for rule in indexed])
        candidates = broadcast_if_small(
            stored(candidates, "secret_candidates").toDF(block_col, matches_col)
        )
        docs = docs.join(
            candidates, trigrams.posting_block(doc_id) == col(block_col), "left"
        )

    def match_rule(rank: int, rule: SecretRule) -> Column:
        is_candidate = lit(True)
        if rule in indexed:
            bit = col(matches_col)[indexed.index(rule)].bitwiseAND(
                trigrams.posting_bit(doc_id)
            )
            is_candidate = coalesce(bit != 0, isnull(doc_id))
        fields = {**rule._asdict(), "rank": rank}
        rule_struct = struct(
            *(lit(value).alias(name) for name, value in fields.items())
        )
        return when(is_candidate & text.rlike(rule.pattern), rule_struct)

    matching = array_compact(
        array(*(match_rule(*ranked) for ranked in enumerate(rules)))
    )
    spans = sort_array(
        flatten(transform(matching, lambda rule: _match_spans(text, rule)))
    )
    secrets = transform(
        spans,
        lambda span: struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    return docs.withColumn("secrets", once(secrets)).drop(block_col, matches_col)


def masked(text: Column, secrets: Column, mask: str = MASK) -> Column:
    """Replace each secret in the text with ``mask``, merging overlapping or adjacent spans."""

    def redact(utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            pos = (4 * start + 1).cast("int")
            length = (4 * (end - start)).cast("int")
            byte_order_mark = lit("\ufeff".encode("utf-32-be"))
            return decode(
                concat(byte_order_mark, substring(utf32, pos, length)), "UTF-32"
            )

        def mask_segment(secret: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            is_new_span = (i == 0) | (secret["start"] > prev_end)
            return when(
                is_new_span, concat(slice_text(prev_end, secret["start"]), lit(mask))
            )

        suffix = slice_text(element_at(max_ends, -1), F.length(text))
        return concat(array_join(transform(secrets, mask_segment), ""), suffix)

    # UTF-32 uses four bytes per code point, so slicing doesn't need to scan from the start.
    utf32 = encode(text, "UTF-32")
    max_ends = prefix_scan(secrets["end"], greatest)
    redacted = let(utf32, lambda chars: let(max_ends, lambda ends: redact(chars, ends)))
    return when(size(secrets) > 0, redacted).otherwise(text)


def _match_spans(text: Column, rule: Column) -> Column:
    """Return the spans of a rule's matches.

    Spark doesn't expose match offsets, so they are computed as cumulative match and gap lengths.
    """
    matches = regexp_extract_all(text, rule["pattern"], 0)
    secrets = regexp_extract_all(text, rule["pattern"], rule["group"])
    deltas = zip_with(
        split(text, rule["pattern"]), matches, lambda a, b: F.length(concat(a, b))
    )

    def span_length(match: Column, secret: Column) -> Column:
        reported = when(rule["whole_match"], match).otherwise(secret)
        return when(F.length(secret) >= rule["min_length"], F.length(reported))

    def build_span(length: Column, end: Column) -> Column:
        return struct(
            (end - length).alias("start"),
            rule["rank"].alias("rank"),
            end.alias("end"),
            rule["kind"].alias("kind"),
        )

    lengths = zip_with(matches, secrets, span_length)
    spans = zip_with(lengths, prefix_scan(array_compact(deltas), add), build_span)
    return F.filter(spans, lambda s: isnotnull(s["start"]))
