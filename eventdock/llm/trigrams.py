"""A trigram index for finding the candidate documents for a regular expression.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). The index and queries
ignore ASCII case and map non-ASCII characters to ``?``, which can only add false positives.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from re import _parser as syntax
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    greatest,
    isnotnull,
    length,
    lit,
    lower,
    map_from_entries,
    regexp_replace,
    sequence,
    shiftright,
    struct,
    substring,
    try_element_at,
)

# A subpattern that can match more strings than this is treated as matching anything.
MAX_STRINGS = 16

# Texts are indexed in overlapping chunks of this many characters to keep rows small.
_CHUNK_SIZE = 2048

# Nested and intersected character classes, escapes and flags that differ between Java and Python.
_INCOMPATIBLE_SYNTAX = re.compile(r"&&|\[[^\]]*\[|\\[v0]|\(\?[a-z]*[ux]")


class Query(NamedTuple):
    """A boolean trigram query: the AND of ``terms`` if ``needs_all``, otherwise their OR."""

    needs_all: bool
    terms: frozenset["Query | str"]

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        return set().union(
            *({t} if isinstance(t, str) else t.trigrams() for t in self.terms)
        )


MATCH_ALL = Query(True, frozenset())


def trigram_query(pattern: str) -> Query:
    """Build a query that all matching texts satisfy, or ``MATCH_ALL`` if no trigram is required."""
    if _INCOMPATIBLE_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        parsed = syntax.parse(pattern)
    except re.error:
        return MATCH_ALL
    return _all_of([_to_query(_analyze_sequence(parsed))])


def build_index(docs: DataFrame) -> DataFrame:
    """Build an inverted trigram index from ``doc_id`` and ``text``.

    Each row holds a ``bits`` bitmap for one ``trigram`` and one ``block`` of 64 ids, so row size
    doesn't depend on trigram frequency. To reuse the index across searches, write it sorted by
    trigram. If it isn't materialized, Spark builds only the postings that a search reads.
    """
    normalized = lower(regexp_replace("text", r"[^\x00-\x7F]", "?")).cast("binary")

    def explode_windows(df: DataFrame, step: int) -> DataFrame:
        last_start = greatest(length("chars") - 2, lit(1))
        starts = df.withColumn(
            "start", explode(sequence(lit(1), last_start, lit(step)))
        )
        return starts.select(
            "doc_id", substring("chars", "start", step + 2).alias("chars")
        )

    texts = docs.filter(isnotnull("doc_id")).select(
        "doc_id", explode(array(normalized)).alias("chars")
    )
    trigram = col("chars").cast("string").alias("trigram")
    return (
        explode_windows(explode_windows(texts, _CHUNK_SIZE), 1)
        .groupBy(trigram, posting_block(col("doc_id")).alias("block"))
        .agg(bit_or(posting_bit(col("doc_id"))).alias("bits"))
    )


def search(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return each ``block`` with candidates, and ``matches``: one bitmap per query, in order."""

    def to_bitmap(term: Query | str) -> Column:
        if isinstance(term, str):
            return coalesce(try_element_at("postings", lit(term)), lit(0))
        bitmaps = map(to_bitmap, sorted(term.terms, key=str))
        return reduce(
            lambda a, b: a.bitwiseAND(b) if term.needs_all else a.bitwiseOR(b), bitmaps
        )

    query_trigrams = sorted(set().union(*(query.trigrams() for query in queries)))
    return (
        index.filter(col("trigram").isin(query_trigrams))
        .groupBy("block")
        .agg(
            map_from_entries(collect_list(struct("trigram", "bits"))).alias("postings")
        )
        .select("block", array(*map(to_bitmap, queries)).alias("matches"))
        .filter(exists("matches", lambda bitmap: bitmap != 0))
    )


def posting_block(doc_id: Column) -> Column:
    """Return the id of the postings block that contains a document."""
    return shiftright(doc_id.cast("long"), 6)


def posting_bit(doc_id: Column) -> Column:
    """Return the bitmask for a document within its postings block."""
    return call_function(
        "shiftleft", lit(1).cast("long"), doc_id.bitwiseAND(63).cast("int")
    )


# Result of analyzing a subpattern: either the set of strings it matches or a trigram query.
_MatchInfo = set[str] | Query


def _analyze_sequence(items: Iterable) -> _MatchInfo:
    required, exact = [], {""}
    for info in _analyze_items(items):
        if isinstance(info, Query):
            required += [_to_query(exact), info]
            exact = {""}
        elif len(exact) * len(info) > MAX_STRINGS:
            required.append(_to_query(exact))
            exact = info
        else:
            exact = {prefix + suffix for prefix in exact for suffix in info}
    return _all_of([*required, _to_query(exact)]) if required else exact


def _analyze_items(items: Iterable) -> Iterator[_MatchInfo]:
    for opcode, value in items:
        if opcode is syntax.LITERAL:
            yield {_fold_case(value)}
        elif opcode is syntax.IN:
            yield _analyze_char_class(value)
        elif opcode is syntax.SUBPATTERN:
            yield from _analyze_items(value[-1])
        elif opcode is syntax.BRANCH:
            yield _merge_alternatives(
                [_analyze_sequence(branch) for branch in value[1]]
            )
        elif opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT):
            yield from _analyze_repeat(*value)
        elif opcode not in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
            yield MATCH_ALL


def _analyze_repeat(min_count: int, max_count: int, body: Iterable) -> list[_MatchInfo]:
    info = _analyze_sequence(body)
    if (min_count, max_count) == (0, 1):
        return [_merge_alternatives([info, {""}])]
    required = [info] * min(min_count, 3)
    return required if max_count == len(required) else [*required, MATCH_ALL, *required]


def _analyze_char_class(members: Iterable) -> _MatchInfo:
    chars = set()
    for opcode, value in members:
        if opcode is syntax.LITERAL:
            chars.add(_fold_case(value))
        elif opcode is syntax.RANGE and value[1] - value[0] < MAX_STRINGS:
            chars.update(map(_fold_case, range(value[0], value[1] + 1)))
        else:
            return MATCH_ALL
    return chars


def _merge_alternatives(alternatives: list[_MatchInfo]) -> _MatchInfo:
    if any(isinstance(info, Query) for info in alternatives):
        return _any_of(map(_to_query, alternatives))
    return set().union(*alternatives)


def _to_query(info: _MatchInfo) -> Query:
    if isinstance(info, Query):
        return info
    trigram_sets = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in info}
    minimal = (
        terms
        for terms in trigram_sets
        if not any(other < terms for other in trigram_sets)
    )
    return _any_of(Query(True, trigrams) for trigrams in minimal)


def _all_of(queries: Iterable[Query]) -> Query:
    return Query(
        True, frozenset().union(*(q.terms if q.needs_all else {q} for q in queries))
    )


def _any_of(queries: Iterable[Query]) -> Query:
    alternatives = frozenset(queries)
    if MATCH_ALL in alternatives:
        return MATCH_ALL
    return (
        next(iter(alternatives))
        if len(alternatives) == 1
        else Query(False, alternatives)
    )


def _fold_case(code_point: int) -> str:
    return chr(code_point).lower() if code_point < 128 else "?"
