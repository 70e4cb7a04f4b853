"""Tests for secret detection and masking. All credentials in this file are fake."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, explode
from eventdock.llm.secrets import DEFAULT_RULES, MASK, SecretRule, find_secrets, masked
from eventdock.llm.trigrams import MATCH_ALL, build_index, search, trigram_query
from tests.compare import get_physical_plan, collect_rows
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    index_by_id,
    documents,
    make_random_text,
)

HEX = "0123456789abcdef" * 2
SECRET_SAMPLES = {
    "private_key": "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----",
    "web_token": "eyJ" + "x" * 9 + ".eyJ" + "y" * 9 + ".zzz",
    "bearer": "Authorization: Bearer " + "m" * 20,
    "url_password": "https://nobody:made-up@example.invalid/",
    "github_token": "ghp_" + "X" * 36,
    "slack_token": "xoxb-" + "X" * 12,
    "stripe_key": "sk_live_" + "X" * 16,
    "google_key": "AIza" + "X" * 35,
}
FRAGMENTS = [
    *(
        "token",
        "TOKEN",
        "toKen",
        "Api_Key",
        "apikey",
        "passwd",
        "ſecret",
        "AKIA",
        "X" * 11,
        "7",
    ),
    *(
        "=",
        " = ",
        ":",
        '"',
        "'",
        " ",
        "\n",
        "\t",
        "é",
        "😀",
        "\ufeff",
        "short",
        "long-enough",
    ),
    *("token=", "password: ", HEX, HEX[1:], *SECRET_SAMPLES.values()),
]


def brute_force(text, rules=DEFAULT_RULES, full_match_kinds=()):
    spans = [
        (
            match.start(0 if rule.kind in full_match_kinds else rule.group),
            rank,
            match.end(),
            rule.kind,
        )
        for rank, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return [
        {"kind": kind, "start": start, "end": end}
        for start, _, end, kind in sorted(spans)
    ]


def brute_masked(text):
    chars = list(text)
    for span in brute_force(text):
        chars[span["start"] : span["end"]] = "\0" * (span["end"] - span["start"])
    return re.sub("\0+", MASK, "".join(chars))


def matches_query(query, text):
    if isinstance(query, str):
        return query in text
    return (all if query.needs_all else any)(
        matches_query(term, text) for term in query.terms
    )


def test_spans_and_masks_match_brute_force(spark, either_plan):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(14))) for _ in range(400)]
    texts += ["z" * n + "secret=abcdefgh" for n in range(2036, 2052)]
    texts += [
        *SECRET_SAMPLES.values(),
        f"😀 token={HEX} " * 3000 + make_random_text(0, 50_000),
    ]
    ids = [(n - 200) * 7 for n in range(len(texts))]
    result = find_secrets(documents(spark, texts, ids))
    result = index_by_id(
        result.withColumn("masked", masked(col("text"), col("secrets")))
    )
    assert [result[n]["secrets"] for n in ids] == list(map(brute_force, texts))
    assert [result[n]["masked"] for n in ids] == list(map(brute_masked, texts))
    kinds = {secret["kind"] for row in result.values() for secret in row["secrets"]}
    assert kinds == {rule.kind for rule in DEFAULT_RULES}
    assert_extra_columns_preserved(result.values())


def test_finds_expected_spans_with_null_and_duplicate_ids(spark):
    texts = [
        f'😀token = "{HEX}"',
        "token=token = abcdefghij",
        None,
        "",
        "AKIA" + "B" * 12,
    ]
    result_df = find_secrets(
        documents(spark, texts, [1, 1, 2, 3, None], secrets=["old"] * 5)
    )
    assert {row.text: list(map(tuple, row.secrets)) for row in result_df.collect()} == {
        **dict.fromkeys(texts, []),
        texts[0]: [("assign", 10, 42), ("hex", 10, 42)],
        texts[4]: [("access", 0, 16)],
    }
    assert not re.search("Python|Pandas|InArrow", get_physical_plan(result_df))
    assert find_secrets(documents(spark, [])).isEmpty()


def test_stored_index_prunes_candidate_documents_per_rule(spark, tmp_path):
    docs_df = documents(spark, ["no key here", "PIN 1234", "pin code", "spinach 1"])
    build_index(docs_df).write.parquet(str(tmp_path / "index"))
    index_df = spark.read.parquet(str(tmp_path / "index"))
    rules = [SecretRule("pin", r"(?i)pin (\d+)", 1), SecretRule("digit", r"\d$")]
    assert collect_rows(search(index_df, [trigram_query(rules[0].pattern)])) == [
        (0, [0b0110])
    ]

    def collect_secret_kinds(index_df):
        return collect_rows(
            find_secrets(docs_df, rules, index_df).select(
                "doc_id", explode("secrets.kind")
            )
        )

    assert collect_secret_kinds(index_df) == [(1, "digit"), (1, "pin"), (3, "digit")]
    assert collect_secret_kinds(index_df.limit(0)) == [(1, "digit"), (3, "digit")]


@pytest.mark.parametrize(
    "pattern", ["[0-9a-f]+", "ab", "abc|d", "(abc)*", r"\p{L}abc", "[a[b]]cd"]
)
def test_patterns_without_required_trigrams_fall_back_to_full_scan(pattern):
    assert trigram_query(pattern) == MATCH_ALL


ATOMS = st.sampled_from(
    ["a", "B", "ab", "abc", "é", "[ab]", "[a-c]", "[^a]", ".", r"\d"]
)
PATTERNS = st.recursive(
    ATOMS,
    lambda inner: st.lists(inner, min_size=2, max_size=4).map("".join)
    | st.builds("({}|{})".format, inner, inner)
    | st.builds(
        "({}){}".format, inner, st.sampled_from(["?", "*", "+", "{2}", "{4}", "{1,2}"])
    ),
    max_leaves=6,
)


@settings(max_examples=200, deadline=None, database=None)
@given(PATTERNS, st.data())
def test_trigram_query_has_no_false_negatives(pattern, data):
    text = data.draw(st.from_regex(pattern, fullmatch=True, alphabet="aBbcé1x"))
    assert matches_query(trigram_query(pattern), text.replace("é", "?").lower())
