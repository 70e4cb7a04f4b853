"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last return the ``documents`` schema. :func:`run_pipeline` materializes each result as
Parquet in the shared directory, so losing an executor only recomputes work within one stage.

Every stage reads full texts, ignores extra columns, accepts nulls in any column, and returns empty
output for empty input. Duplicates remain until the third stage, which also drops null-id rows.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from eventdock.llm.chunks import read_tokenizer
from eventdock.llm.jaccard import remove_near_duplicates
from eventdock.llm.jobs import PACKING_TOKENIZER, read_dataset
from eventdock.llm.language import identify_language, train_language_model
from eventdock.llm.packing import pack_documents
from eventdock.llm.quality import evaluate_quality
from eventdock.llm.secrets import find_secrets, masked
from eventdock.llm.tables import stored

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate lines. Drop null, short, repetitive and boilerplate-heavy texts."""
    return _replace_text(evaluate_quality(docs).filter("kept"), col("clean_text"))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the languages labeled in the corpus.

    Unlabeled documents can still pass, but if the corpus has no labels, every document is dropped.
    """
    identified_df = identify_language(docs, train_language_model(docs))
    return identified_df.filter(~col("rejected")).select(*COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id in each group."""
    return remove_near_duplicates(docs.select(*COLUMNS))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask every credential without dropping rows. Null text stays null."""
    return _replace_text(find_secrets(docs), masked(col("text"), col("secrets")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and split the token ids into segments of 2,048-token sequences."""
    return pack_documents(docs, read_tokenizer(PACKING_TOKENIZER)).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("quality_rules", remove_boilerplate),
    ("language_id", keep_known_languages),
    ("jaccard_join", drop_near_copies),
    ("secret_scans", mask_secrets),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` dataset in ``sf_dir`` and return the packed segments."""
    docs = read_dataset(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def _replace_text(docs: DataFrame, text: Column) -> DataFrame:
    updated_df = docs.withColumn("text", text)
    return updated_df.withColumn("n_chars", length("text").cast("long")).select(
        *COLUMNS
    )
