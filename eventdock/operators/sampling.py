"""Fixed-size stratified sampling that depends only on the seed and the row values."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    explode,
    isnull,
    least,
    lit,
    log,
    row_number,
    sequence,
    xxhash64,
)

from eventdock.functions.draws import draw, uniform_fraction


def sample_per_group(
    df: DataFrame, key: str, sample_size: int, seed: int, count_as: str
) -> DataFrame:
    """Sample rows per ``key`` without replacement, and add the group's size as ``count_as``.

    Every row gets an exponentially distributed sort key, and the ``sample_size`` smallest are kept.
    Duplicate rows hash alike, so their sort keys are generated as order statistics: with ``n``
    duplicates remaining, the next key adds an exponential draw divided by ``n``. Only the first
    ``sample_size`` can be selected, so a heavily duplicated row is never fully expanded.
    """

    def add_exponential_increment(acc: Column, duplicate_index: Column) -> Column:
        exponential_draw = -log(
            uniform_fraction(draw(seed, "sample", "_row", duplicate_index))
        )
        return acc + exponential_draw / (col("_copies") - duplicate_index)

    columns = df.columns
    # xxhash64 skips nulls, so hash each column's null indicator too.
    row_hash = xxhash64(*(part for name in columns for part in (name, isnull(name))))
    duplicate_indices = sequence(lit(0), least("_copies", lit(sample_size)) - 1)
    sort_key = aggregate(sequence(lit(0), "_copy"), lit(0.0), add_exponential_increment)
    sampled = (
        df.groupBy(*columns)
        .agg(count("*").alias("_copies"))
        .select("*", row_hash.alias("_row"), explode(duplicate_indices).alias("_copy"))
        .select(*columns, sort_key.alias("_due"))
        # Filtering on the rank lets Spark apply the group limit in each task before the shuffle.
        .withColumn(
            "_place", row_number().over(Window.partitionBy(key).orderBy("_due"))
        )
        .filter(col("_place") <= sample_size)
    )
    group_sizes = df.groupBy(key).agg(count("*").alias(count_as))
    return sampled.join(group_sizes, key).select(*columns, count_as)
