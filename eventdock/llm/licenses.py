"""Detect license notices with a paragraph classifier and confirm them against templates.

The classifier is a multinomial logistic regression over binary unigram and bigram features from
known notices. It includes an "unknown" class trained on background text from the corpus, and its
probabilities are calibrated on a holdout set. Each line is treated as a paragraph, unless the line
break splits a bigram of a known notice, as happens when a notice is line-wrapped.
"""

import random
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import cycle, islice, pairwise, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    explode,
    length,
    lit,
    pmod,
    sort_array,
    split,
    xxhash64,
)

from eventdock.llm.batches import (
    converted,
    split_words,
    texts_to_buffers,
    texts_from_buffers,
)
from eventdock.llm.expressions import once, null_to_empty
from eventdock.llm.license_texts import (
    GRANT_SUFFIXES,
    HARD_NEGATIVES,
    GRANT_PREFIXES,
    default_templates,
)

UNKNOWN = "unknown"
MIN_PROBABILITY = 0.5
MIN_SIMILARITY = 0.8

# A single line of a wrapped notice is enough to confirm it if the line has this many bigrams.
_BIGRAMS_PER_LINE = 8

# Paragraphs at least this similar to a template are unsafe to use as negative examples.
_SUSPECT_THRESHOLD = 0.7

# Replaces a masked word so that the adjacent words don't form a spurious bigram.
_MASK_TOKEN = "\N{HORIZONTAL ELLIPSIS}"

_EXAMPLES_PER_FAMILY = 300
_MAX_EXAMPLE_CHARS = 2000
_HOLDOUT_INTERVAL = 5

# Byte lookup table that lowercases ASCII letters and maps non-alphanumeric ASCII to spaces.
_NORMALIZATION_TABLE = np.array(
    [ord(chr(b).lower() if chr(b).isalnum() else " ") for b in range(128)]
    + [*range(128, 256)],
    np.uint8,
)
_FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "paragraph": pa.int32(),
            "family": pa.string(),
            "probability": pa.float64(),
            "similarity": pa.float64(),
            "confirmed": pa.bool_(),
        }
    )
)

Bigrams = frozenset[tuple[str, str]]


class NgramVocabulary:
    """Vocabulary of unigrams and bigrams used to extract features from paragraphs."""

    def __init__(self, phrases: Sequence[list[str]]):
        self._words = sorted({word for phrase in phrases for word in phrase})
        ids = {word: i for i, word in enumerate(self._words)}
        bigram_keys = [
            ids[a] * len(ids) + ids[b] for words in phrases for a, b in pairwise(words)
        ]
        self._pairs = np.unique(bigram_keys)
        self.size = len(self._words) + len(self._pairs)

    def find(self, paragraphs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and column indices of the sparse paragraph-by-n-gram matrix."""
        ids, rows, bigram_ids = self._locate(paragraphs)
        is_bigram = (bigram_ids >= 0) & (np.diff(rows) == 0)
        rows = np.concatenate([rows, rows[1:][is_bigram]])
        columns = np.concatenate([ids, len(self._words) + bigram_ids[is_bigram]])
        return np.divmod(np.unique(rows * self.size + columns), self.size)

    def continued(self, lines: pa.Array) -> np.ndarray:
        """Return the indices of lines whose preceding line break splits a known bigram."""
        _, rows, bigram_ids = self._locate(lines)
        return rows[1:][(bigram_ids >= 0) & (np.diff(rows) == 1)]

    def _locate(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return known word ids in order, their rows, and each adjacent pair's bigram id or -1."""
        words, rows = _tokenize(texts)
        ids = (
            pc.index_in(words, pa.array(self._words, words.type))
            .fill_null(-1)
            .to_numpy()
        )
        positions = np.flatnonzero(ids >= 0)
        ids = ids[positions].astype(np.int64)
        bigram_keys = ids[:-1] * len(self._words) + ids[1:]
        bigram_ids = np.searchsorted(self._pairs, bigram_keys).clip(
            max=len(self._pairs) - 1
        )
        is_bigram = (self._pairs[bigram_ids] == bigram_keys) & (np.diff(positions) == 1)
        return ids, rows[positions], np.where(is_bigram, bigram_ids, -1)


class LicenseModel(NamedTuple):
    """License classifier returned by :func:`train_license_model`.

    Class 0 is ``UNKNOWN``. ``telling_words`` holds each family's words that most others don't use.
    """

    families: list[str]
    grams: NgramVocabulary
    weights: np.ndarray
    intercepts: np.ndarray
    templates: dict[str, list[Bigrams]]
    telling_words: dict[str, set[str]]

    def logits(self, paragraphs: pa.Array) -> np.ndarray:
        """Return the class logits for each paragraph."""
        rows, columns = self.grams.find(paragraphs)
        sums = [
            np.bincount(rows, coefs[columns], len(paragraphs)) for coefs in self.weights
        ]
        return np.stack(sums, axis=1) + self.intercepts


def train_license_model(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] | None = None,
    background_paragraphs: int = 1000,
) -> LicenseModel:
    """Train a license family classifier on augmented copies of ``templates``.

    The unknown class is trained on hard negatives and up to ``background_paragraphs`` paragraphs
    from the ``text`` column of ``docs`` that resemble no template. ``docs`` may be empty.
    """
    phrases_by_family = {
        family: list(map(_words, texts))
        for family, texts in (templates or default_templates()).items()
    }
    bigrams = {
        family: [frozenset(pairwise(w)) for w in phrases]
        for family, phrases in phrases_by_family.items()
    }
    all_templates = [
        template for bigram_sets in bigrams.values() for template in bigram_sets
    ]
    background = map(_words, _sample_paragraphs(docs, background_paragraphs))
    background = [
        words
        for words in background
        if _template_similarity(words, all_templates) < _SUSPECT_THRESHOLD
    ]

    context_phrases = map(_words, (*GRANT_PREFIXES, *GRANT_SUFFIXES, *HARD_NEGATIVES))
    vocab = NgramVocabulary(
        [
            *context_phrases,
            *(words for phrases in phrases_by_family.values() for words in phrases),
        ]
    )
    examples = _generate_examples(list(phrases_by_family.values()), background)
    holdout = examples[::_HOLDOUT_INTERVAL]
    del examples[::_HOLDOUT_INTERVAL]
    weights, intercepts = _fit_classifier(docs.sparkSession, vocab, examples)
    families = [UNKNOWN, *phrases_by_family]
    distinctive_words = _find_distinctive_words(phrases_by_family)
    model = LicenseModel(
        families, vocab, weights, intercepts, bigrams, distinctive_words
    )
    return _calibrate(model, holdout)


def find_licenses(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """Classify every paragraph in ``text`` and add two columns.

    - ``license_findings``: one entry per likely notice, with its ``paragraph`` (zero-based first
      line), predicted ``family`` and ``probability``, ``similarity`` to the family's closest
      template, and whether that similarity ``confirmed`` it. Ties go to the family listed first.
      Any other confirmed families for the paragraph follow, e.g. for a dual license.
    - ``licenses``: the confirmed families, sorted.

    Null or empty text has no findings. Every row is returned and classified independently,
    regardless of length or duplicates, and empty input gives empty output. Existing columns with
    these names are replaced.
    """
    findings = converted(
        null_to_empty("text"), lambda: partial(_scan_texts, model), _FINDINGS_TYPE
    )
    confirmed = F.filter("license_findings", lambda finding: finding["confirmed"])
    families = sort_array(array_distinct(confirmed["family"]))
    return docs.withColumn("license_findings", once(findings)).withColumn(
        "licenses", families
    )


def _scan_texts(model: LicenseModel, texts: pa.Array) -> list[list[tuple]]:
    paragraphs, text_indices, first_lines = _split_paragraphs(texts, model.grams)
    findings = [[] for _ in range(len(texts))]
    for index, *finding in sorted(
        _detect_notices(model, paragraphs), key=lambda notice: notice[0]
    ):
        findings[text_indices[index]].append((first_lines[index], *finding))
    return findings


def _split_paragraphs(
    texts: pa.Array, vocab: NgramVocabulary
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return all paragraphs in order, with their source text indices and first line numbers."""
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    text_indices = pc.list_parent_indices(lines_by_text).to_numpy()
    line_numbers = np.arange(len(lines)) - np.searchsorted(text_indices, text_indices)
    continuations = vocab.continued(lines)
    starts = np.delete(
        np.arange(len(lines)), continuations[line_numbers[continuations] > 0]
    )
    paragraph_lines = pa.LargeListArray.from_arrays(
        np.append(starts, len(lines)), lines
    )
    return (
        pc.binary_join(paragraph_lines, pa.scalar(" ", lines.type)),
        text_indices[starts],
        line_numbers[starts],
    )


def _detect_notices(model: LicenseModel, paragraphs: pa.Array) -> Iterator[tuple]:
    """Yield license findings for each paragraph.

    To detect additional licenses, a confirmed paragraph is reclassified with that family's
    distinctive words masked.
    """
    indices = range(len(paragraphs))
    families_by_paragraph = {}
    while indices:
        probabilities = _softmax(model.logits(paragraphs))
        predictions = probabilities.argmax(axis=1)
        confidence = probabilities.max(axis=1)
        masked_paragraphs = {}
        for row in np.flatnonzero((predictions > 0) & (confidence >= MIN_PROBABILITY)):
            index = indices[row]
            family = model.families[predictions[row]]
            words, seen_families = _words(
                paragraphs[row].as_py()
            ), families_by_paragraph.setdefault(index, set())
            similarity = _template_similarity(words, model.templates[family])
            confirmed = similarity >= MIN_SIMILARITY and family not in seen_families
            if confirmed or not seen_families:
                yield index, family, confidence[row], similarity, confirmed
            if confirmed:
                seen_families.add(family)
                distinctive_words = model.telling_words[family]
                masked_paragraphs[index] = " ".join(
                    _MASK_TOKEN if word in distinctive_words else word for word in words
                )
        indices = list(masked_paragraphs)
        paragraphs = pa.array(masked_paragraphs.values(), pa.string())


def _find_distinctive_words(
    phrases_by_family: Mapping[str, Sequence[list[str]]],
) -> dict[str, set[str]]:
    words_by_family = {
        family: set().union(*phrases) for family, phrases in phrases_by_family.items()
    }
    family_counts = Counter(
        word for words in words_by_family.values() for word in words
    )
    common_words = {
        word for word, n in family_counts.items() if 2 * n > len(words_by_family)
    }
    return {family: words - common_words for family, words in words_by_family.items()}


def _tokenize(paragraphs: pa.Array) -> tuple[pa.Array, np.ndarray]:
    data, offsets = texts_to_buffers(paragraphs)
    normalized = texts_from_buffers(_NORMALIZATION_TABLE[data], offsets)
    return split_words(pc.replace_substring(normalized, "licence", "license"))


def _words(paragraph: str) -> list[str]:
    return _tokenize(pa.array([paragraph]))[0].to_pylist()


def _template_similarity(words: list[str], templates: Sequence[Bigrams]) -> float:
    """Return the highest bigram containment, in either direction, against any template."""
    bigrams = frozenset(pairwise(words))
    size = max(len(bigrams), _BIGRAMS_PER_LINE)
    return max(
        len(bigrams & template) / max(min(len(template), size), 1)
        for template in templates
    )


def _sample_paragraphs(docs: DataFrame, size: int) -> list[str]:
    """Sample up to ``size`` lines, downsampling first so tasks don't each emit a full sample."""
    modulus = max(docs.count() // max(size, 1), 1)
    sampled_docs = docs.filter(pmod(xxhash64("text"), lit(modulus)) == 0)
    lines = sampled_docs.select(explode(split("text", "\n")).alias("line"))
    lines = lines.filter(length("line").between(1, _MAX_EXAMPLE_CHARS))
    return [row.line for row in lines.orderBy(xxhash64("line")).limit(size).collect()]


def _generate_examples(
    phrases_by_family: Sequence[list[list[str]]], background: list[list[str]]
) -> list[tuple[str, int]]:
    rng = random.Random(0)
    prefixes, suffixes, hard_negatives = (
        [*map(_words, s)] for s in (GRANT_PREFIXES, GRANT_SUFFIXES, HARD_NEGATIVES)
    )

    def add_context(words: list[str]) -> list[str]:
        context = rng.choice(background) if background and rng.random() < 0.3 else []
        position = rng.randint(0, len(context))
        return context[:position] + words + context[position:]

    def augment(words: list[str]) -> list[str]:
        if len(words) > _BIGRAMS_PER_LINE:
            line = words[: rng.randint(_BIGRAMS_PER_LINE + 1, len(words))]
            return [word for word in line if rng.random() > 0.05]
        if rng.random() < 0.25:
            return words
        return rng.choice(prefixes) + words + rng.choice(suffixes)

    template_words = [
        word for phrases in phrases_by_family for words in phrases for word in words
    ]
    random_phrases = [
        rng.choices(template_words, k=rng.randint(0, 4))
        for _ in range(_EXAMPLES_PER_FAMILY)
    ]
    generic_grants = [
        augment(["under", "the", "other", "license"])
        for _ in range(_EXAMPLES_PER_FAMILY)
    ]
    negatives = [
        *background,
        *map(add_context, [*random_phrases, *generic_grants, *hard_negatives * 20]),
    ]
    examples = [(words, 0) for words in negatives] + [
        (add_context(augment(words)), label)
        for label, phrases in enumerate(phrases_by_family, 1)
        for words in islice(cycle(_template_suffixes(phrases)), _EXAMPLES_PER_FAMILY)
    ]
    rng.shuffle(examples)
    return [(" ".join(words), label) for words, label in examples]


def _template_suffixes(phrases: Sequence[list[str]]) -> list[list[str]]:
    """Return the suffixes of each phrase that start where a wrapped line could begin."""
    return [w[i:] for w in phrases for i in range(max(len(w) - _BIGRAMS_PER_LINE, 1))]


def _fit_classifier(
    spark: SparkSession, vocab: NgramVocabulary, examples: Sequence[tuple[str, int]]
) -> tuple[np.ndarray, np.ndarray]:
    texts, labels = zip(*examples)
    rows, columns = vocab.find(pa.array(texts))
    columns_by_row = np.split(columns, np.searchsorted(rows, np.arange(1, len(texts))))
    vectors = [
        Vectors.sparse(vocab.size, indices, np.ones(len(indices)))
        for indices in columns_by_row
    ]
    train_df = spark.createDataFrame(
        list(zip(vectors, labels)), ["features", "label"]
    ).coalesce(1)
    estimator = LogisticRegression(
        family="multinomial", regParam=1e-4, standardization=False, maxIter=30
    )
    model = estimator.fit(train_df)
    return model.coefficientMatrix.toArray(), model.interceptVector.toArray()


def _calibrate(model: LicenseModel, holdout: Sequence[tuple[str, int]]) -> LicenseModel:
    """Apply the temperature and unknown-class bias that minimize log loss on the holdout set."""
    texts, labels = zip(*holdout)
    logits = model.logits(pa.array(texts))
    is_unknown = np.arange(len(model.families)) == 0

    def log_loss(params: tuple[float, float]) -> float:
        probabilities = _softmax(logits / params[0] + params[1] * is_unknown)
        return -np.log(probabilities[np.arange(len(labels)), labels] + 1e-12).mean()

    param_grid = product(np.geomspace(0.25, 4, 17), np.linspace(-3, 3, 13))
    temperature, unknown_bias = min(param_grid, key=log_loss)
    intercepts = model.intercepts / temperature + unknown_bias * is_unknown
    return model._replace(weights=model.weights / temperature, intercepts=intercepts)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
