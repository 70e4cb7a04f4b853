"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Names that operators use for their internal temporary columns.
CONFLICTING_COLUMNS = (
    "_block _matches _key _own _cut _language _listed _grams _salt block line start ids features "
    "label probability prediction group signature row a.b".split()
)


def make_random_text(
    seed, num_words: int, syllables: str = "ka lo mi nu pe ra si tu ve zo"
) -> str:
    """Generate random text in which repeated word 5-grams are very unlikely."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def table(spark: SparkSession, **columns: pa.Array) -> DataFrame:
    """Create a DataFrame with the given columns plus those in ``CONFLICTING_COLUMNS``."""
    num_rows = len(next(iter(columns.values())))
    extra_columns = dict.fromkeys(
        CONFLICTING_COLUMNS, pa.array(["extra"] * num_rows, pa.string())
    )
    return spark.createDataFrame(pa.table(extra_columns | columns)).coalesce(3)


def documents(
    spark: SparkSession,
    texts: Sequence,
    ids: Sequence | None = None,
    **labels: Sequence
) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text`` and any additional string columns."""
    ids = range(len(texts)) if ids is None else ids
    string_columns = {
        name: pa.array(values, pa.string())
        for name, values in {"text": texts, **labels}.items()
    }
    return table(spark, doc_id=pa.array(ids, pa.int64()), **string_columns)


def index_by_id(df: DataFrame, id_column: str = "doc_id") -> dict:
    """Collect rows into a dictionary keyed by ID, asserting that the IDs are unique."""
    rows = df.toArrow().to_pylist()
    rows_by_id = {row[id_column]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def assert_extra_columns_preserved(rows: Sequence[dict]) -> None:
    """Assert that the columns in ``CONFLICTING_COLUMNS`` are unchanged."""
    assert {row[name] for row in rows for name in CONFLICTING_COLUMNS} == {"extra"}
