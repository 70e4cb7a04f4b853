from zlib import crc32

import pytest
from eventdock.llm.language import identify_language, train_language_model
from tests.compare import collect_rows
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    index_by_id,
    documents,
    make_random_text,
)

# Synthetic languages. The last is written in two scripts.
SYLLABLES = [
    ("open", "ka lo mi nu pe ra si tu"),
    ("closed", "str eng ght wor ick old ump"),
    ("twofold", "že či dž lj nj šo ću"),
    ("twofold", "же чи џа љу ње шо ћу"),
]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (make_random_text(n, 10 + n, syllables), lang)
        for lang, syllables in SYLLABLES
        for n in range(80)
    ]
    rows += [(None, "open"), ("123", "digits"), ("unlabelled", None), *rows[:1] * 200]
    texts, labels = zip(*rows)
    return train_language_model(
        documents(spark, texts, lang=labels), texts_per_language=70
    )


def test_identifies_language_of_unseen_texts_in_each_script(spark, model):
    cases = [
        (make_random_text(-n, n, syllables), lang)
        for lang, syllables in SYLLABLES
        for n in (12, 300, 50_000)
    ]
    rows_by_id = index_by_id(
        identify_language(documents(spark, [text for text, _ in cases]), model)
    )
    assert [rows_by_id[n]["lang_pred"] for n in sorted(rows_by_id)] == [
        lang for _, lang in cases
    ]
    assert all(
        0.6 < row["score"] <= 1 and not row["rejected"] for row in rows_by_id.values()
    )
    assert model.languages == ["closed"] * 2 + ["open"] * 2 + ["twofold"] * 2
    assert_extra_columns_preserved(rows_by_id.values())


def test_prediction_uses_full_text(spark, model):
    text = (
        make_random_text(0, 2000, SYLLABLES[0][1])
        + " "
        + make_random_text(1, 40_000, SYLLABLES[1][1])
    )
    assert (
        identify_language(documents(spark, [text]), model).first().lang_pred == "closed"
    )


def test_unknown_languages_are_rejected_and_texts_without_letters_are_undetermined(
    spark, model
):
    unknown_texts = [
        make_random_text(0, 40, "αβ γο δε λι μου"),
        make_random_text(0, 200, "the qui bro fox jum laz dog ka"),
    ]
    texts = [*unknown_texts, None, "", "12 ½ _ 😀", None]
    rows_by_id = index_by_id(
        identify_language(documents(spark, texts, score=texts), model)
    )
    assert all(row["rejected"] for row in rows_by_id.values())
    assert {rows_by_id[n]["lang_pred"] for n in (0, 1)} <= set(model.languages)
    assert {
        (rows_by_id[n]["lang_pred"], rows_by_id[n]["score"]) for n in range(2, 6)
    } == {("und", 0.0)}
    assert identify_language(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    "labels, expected", [([], ("und", True)), (["b", "a"], ("a", False))]
)
def test_empty_training_set_and_tied_scores(spark, labels, expected):
    small_model = train_language_model(
        documents(spark, ["same words"] * len(labels), lang=labels)
    )
    predictions_df = identify_language(documents(spark, ["same words"]), small_model)
    assert collect_rows(predictions_df.select("lang_pred", "rejected")) == [expected]
