import random
import re
from collections import Counter
from eventdock.llm.quality import WORD, QualityThresholds, evaluate_quality
from tests.compare import get_physical_plan, collect_rows
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    index_by_id,
    documents,
    make_random_text,
)


def normalised(line):
    return re.sub("[0-9]+", "0", "".join(re.findall(WORD, line)).lower())


def brute_force_quality(texts, hosts, thresholds=QualityThresholds()):
    distinct_docs = {
        (host, text) for host, text in zip(hosts, texts) if re.search(WORD, text or "")
    }
    host_doc_counts = Counter(host for host, _ in distinct_docs)
    line_doc_counts = Counter(
        (host, line)
        for host, text in distinct_docs
        for line in {*map(normalised, text.split("\n"))}
    )

    def should_keep_line(host, line):
        max_share = (
            thresholds.max_line_share if len(line) <= thresholds.short_line_chars else 0
        )
        max_docs = max(thresholds.max_line_documents, max_share * host_doc_counts[host])
        return not line or line_doc_counts[host, line] <= max_docs

    for text, host in zip(texts, hosts):
        lines, words = (text or "").split("\n"), re.findall(WORD, text or "")
        clean_lines = [x for x in lines if should_keep_line(host, normalised(x))]
        ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        ngram_counts = Counter(ngrams)
        repeated_positions = {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(5)
        }
        lines_with_words = [line for line in lines if re.search(WORD, line)]
        n_chars = len("".join(words))
        n_clean_chars = len("".join(re.findall(WORD, "\n".join(clean_lines))))
        base_failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
        depleted = clean_lines != lines and (
            n_clean_chars < 30 or 4 * n_clean_chars < n_chars
        )
        yield {
            "n_words": len(words),
            "word_chars": n_chars,
            "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
            "n_dup_lines": len(lines_with_words) - len(set(lines_with_words)),
            "n_repeat_words": len(repeated_positions),
            "base_failed": base_failed,
            "n_boilerplate_lines": len(lines) - len(clean_lines),
            "clean_text": "\n".join(clean_lines),
            "depleted": depleted,
            "kept": not (base_failed or depleted),
        }


def test_edge_case_texts_match_brute_force(spark, either_plan):
    rng = random.Random(2)
    fragments = [
        "a",
        "b ",
        "a a a ",
        " ",
        "\n",
        "\r\n",
        "\x0b",
        "\xa0",
        "😀",
        "<#|",
        "\nPage 12\n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(200)]
    texts += [
        f"{make_random_text(n, 3 * n)}\nPAGE  {n}\n{make_random_text('footer', 20)}"
        for n in range(40)
    ]
    texts += [
        None,
        "",
        " \n ",
        make_random_text(0, 60_000) + " again and again" * 2000,
        "a b c d e",
    ]
    hosts = rng.choices(["big", "big", None, "small"], k=len(texts))
    rows_by_id = index_by_id(
        evaluate_quality(documents(spark, texts, source=hosts, kept=hosts))
    )
    for n, expected in enumerate(brute_force_quality(texts, hosts)):
        assert {name: rows_by_id[n][name] for name in expected} == expected
    assert {row["kept"] for row in rows_by_id.values()} == {True, False}
    assert_extra_columns_preserved(rows_by_id.values())


def test_removes_boilerplate_per_host_and_counts_duplicate_documents_once(spark):
    footer = make_random_text("footer", 12)
    duplicate_text = make_random_text("copied", 30)
    texts = (
        [f"{make_random_text(n, 20)}\n{footer}" for n in range(6)]
        + [f"Stub\n{footer}"]
        + [duplicate_text] * 9
    )
    ids = [*range(7), *[7] * 8, None]
    hosts = ["elsewhere"] + ["here"] * 15
    quality_df = evaluate_quality(documents(spark, texts, ids, source=hosts))
    assert collect_rows(
        quality_df.select("doc_id", "clean_text", "base_failed", "kept")
    ) == [
        (None, duplicate_text, False, True),
        (0, texts[0], False, True),
        *((n, make_random_text(n, 20), False, True) for n in range(1, 6)),
        (6, "Stub", False, False),
        *[(7, duplicate_text, False, True)] * 8,
    ]
    assert not re.search("Python|Pandas|InArrow", get_physical_plan(quality_df))


def test_long_line_boilerplate_threshold_is_independent_of_host_size(
    spark, either_plan
):
    footer = make_random_text("footer", 4)
    passage = make_random_text("passage", 60)
    rare_line = make_random_text("rare", 12)
    shared_lines = (
        [footer] * 36
        + [passage] * 6
        + [rare_line] * 5
        + ["Yes."] * 36
        + ["Log in"] * 41
    )
    bodies = [make_random_text(n, 12) for n in range(20_000)]
    texts = [f"{body}\n{line}" for body, line in zip(bodies, shared_lines)] + bodies[
        len(shared_lines) :
    ]
    quality_df = evaluate_quality(
        documents(spark, texts, source=["large"] * len(texts))
    )
    affected_df = quality_df.where(
        "n_boilerplate_lines > 0 OR clean_text != text OR NOT kept"
    )
    assert collect_rows(
        affected_df.select("doc_id", "n_boilerplate_lines", "clean_text", "kept")
    ) == [
        (n, 1, bodies[n], line != passage)
        for n, line in enumerate(shared_lines)
        if line in (footer, passage, "Log in")
    ]


def test_empty_input(spark):
    assert evaluate_quality(documents(spark, [], source=[])).isEmpty()
