"""URL filtering with allow/block rules, falling back to a trained classifier."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    transform,
    when,
)

from eventdock.functions import ColumnOrName
from eventdock.functions.text import lower_ascii
from eventdock.llm.expressions import null_to_empty, unique_column_name

ALLOW, BLOCK = "allow", "block"
GRAM_LENGTHS = (3, 4, 5)
N_FEATURES = 1 << 16

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    """An allow/block rule for URLs on ``host`` or its subdomains with the path prefix ``path``."""

    verdict: str
    host: str
    path: str


def extract_host(url: ColumnOrName) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return lower_ascii(regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, 1))


def extract_path(url: ColumnOrName) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, 2)


def train_url_classifier(
    labelled: DataFrame, regularization: float = 0.002
) -> PipelineModel:
    """Fit a logistic regression predicting ``verdict`` from hashed character n-grams of ``url``.

    Rows labelled neither allow nor block are ignored. If only one class remains, it is predicted
    for every URL. If no rows remain, every URL is allowed.
    """
    examples = labelled.filter(col("verdict").isin(ALLOW, BLOCK)).select(
        "url", "verdict"
    )
    if examples.isEmpty():
        examples = labelled.sparkSession.createDataFrame(
            [("", ALLOW)], examples.columns
        )
    label = (col("verdict") == BLOCK).cast("double").alias("label")
    parsed = examples.select(
        extract_host("url").alias("host"), extract_path("url").alias("path"), label
    )
    hasher = HashingTF(
        inputCol="grams", outputCol="features", numFeatures=N_FEATURES, binary=True
    )
    regression = LogisticRegression(
        regParam=regularization, standardization=False, maxIter=20
    )
    return Pipeline(stages=[hasher, regression]).fit(
        parsed.withColumn("grams", _char_ngrams())
    )


def classify_urls(
    pages: DataFrame,
    classifier: PipelineModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``block_probability`` and ``verdict`` for each ``url``.

    ``rule`` is the host and path of the longest matching rule, with ties broken by rule order, or
    null if none matches. That rule sets the verdict; without one, a URL is blocked if its
    probability exceeds ``threshold``. A URL that is null or has no ``://`` is classified with an
    empty host and path. Every row is returned, including long or duplicate URLs, and empty input
    gives empty output. Existing columns with these five names are overwritten.
    """
    host, path = col("host"), col("path")
    rule_matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            array(lit(rule.host + rule.path), lit(rule.verdict)),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    best_match = coalesce(*rule_matches, lit(None).cast("array<string>"))

    hasher, regression = classifier.stages
    ngrams_col, features_col, prob_col = (
        unique_column_name(pages, prefix) for prefix in ("grams", "features", "odds")
    )
    param_map = {
        hasher.inputCol: ngrams_col,
        hasher.outputCol: features_col,
        regression.featuresCol: features_col,
        regression.probabilityCol: prob_col,
        regression.rawPredictionCol: "",
        regression.predictionCol: "",
    }
    parsed = pages.withColumns(
        {"host": extract_host("url"), "path": extract_path("url")}
    )
    scored = classifier.transform(
        parsed.withColumn(ngrams_col, _char_ngrams()), param_map
    )
    probability = vector_to_array(col(prob_col))[1]
    verdict = coalesce(
        best_match[1], when(probability > threshold, BLOCK).otherwise(ALLOW)
    )
    output_cols = {
        "rule": best_match[0],
        "block_probability": probability,
        "verdict": verdict,
    }
    return scored.withColumns(output_cols).drop(ngrams_col, features_col, prob_col)


def _char_ngrams() -> Column:
    def extract_ngrams(part: str) -> Column:
        padded = concat(lit("^"), lower(part), lit("$"))
        ngrams = (
            regexp_extract_all(padded, lit(f"(?s)(?=(.{{{n}}}))"), 1)
            for n in GRAM_LENGTHS
        )
        return transform(concat(*ngrams), lambda ngram: concat(lit(f"{part} "), ngram))

    return concat(extract_ngrams("host"), extract_ngrams("path"))
