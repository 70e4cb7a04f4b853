"""Pack documents into training sequences by splitting concatenated token ids into fixed windows.

The first pass tokenizes each partition and stores its token ids with partition-local offsets. The
second pass uses a prefix sum of the partition totals to compute each document's global offset.
Offsets are materialized so that task retries can't change them. For up to a million partitions
(128 TB at the default size) the offsets are broadcast, so neither pass shuffles token ids.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    call_function,
    col,
    collect_list,
    concat_ws,
    explode,
    greatest,
    least,
    lit,
    repeat,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from eventdock.llm.batches import iter_slices
from eventdock.llm.chunks import (
    ID_TYPE,
    ChunkEncoder,
    load_tokenizer,
    pack_token_ids,
    validate_word_boundaries,
)
from eventdock.llm.expressions import null_to_empty
from eventdock.llm.tables import stored
from eventdock.operators import skew

SEQUENCE_LENGTH = 2048
END_ID = 1

_ENCODED_SCHEMA = "doc_id long, part int, before long, doc_tokens long, ids binary"


def pack_documents(
    docs: DataFrame,
    definition: str,
    length: int = SEQUENCE_LENGTH,
    end_id: int = END_ID,
) -> DataFrame:
    """Split rows of ``doc_id`` and ``text`` into segments that fill sequences of ``length`` tokens.

    ``definition`` is the tokenizer JSON. Each text is tokenized in full and followed by ``end_id``.
    Every sequence except the last is full. Each output row is the boundary record of one segment:

    - ``doc_id``, ``doc_tokens``: the source document and its total token count.
    - ``start``, ``length``, ``ids``: the offset in the document, token count and packed token ids.
    - ``sequence_id``, ``offset``: the zero-based sequence id and the offset in that sequence.

    Null or empty text is encoded as just ``end_id``. Every row is packed, including those with null
    or duplicate ids. Documents are ordered by partition and then by id.
    """
    validate_word_boundaries(load_tokenizer(definition))
    texts = docs.select(col("doc_id").cast("long"), null_to_empty("text").alias("text"))
    encode = partial(_encode_partition, definition=definition, end_id=end_id)
    encoded = stored(
        texts.sortWithinPartitions("doc_id").mapInArrow(encode, _ENCODED_SCHEMA), "ids"
    )

    # This global window only processes one row per input partition.
    cumulative_window = Window.orderBy("part").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = encoded.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    partition_offsets = totals.select(
        "part", (F.sum("total").over(cumulative_window) - col("total")).alias("base")
    )
    partition_offsets = stored(partition_offsets, "offsets")
    if partition_offsets.count() <= skew.MAX_BROADCAST_ROWS:
        partition_offsets = broadcast(partition_offsets)

    doc_start = col("base") + col("before")
    doc_end = doc_start + col("doc_tokens")
    sequence_start = col("sequence_id") * length
    segment_start = greatest(doc_start, sequence_start)
    start = segment_start - doc_start
    size = least(doc_end, sequence_start + length) - segment_start
    sequence_ids = sequence(
        _integer_divide(doc_start, length), _integer_divide(doc_end - 1, length)
    )
    return (
        encoded.join(partition_offsets, "part")
        .withColumn("sequence_id", explode(sequence_ids))
        .select(
            "doc_id",
            "doc_tokens",
            start.alias("start"),
            size.alias("length"),
            substring(
                "ids", _token_count_to_bytes(start) + 1, _token_count_to_bytes(size)
            ).alias("ids"),
            "sequence_id",
            (segment_start - sequence_start).alias("offset"),
        )
    )


def assemble_sequences(
    segments: DataFrame, length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Merge segments into rows of ``sequence_id``, ``n_tokens``, packed ``ids`` and ``boundaries``.

    A short sequence is padded to ``length`` unless its token count is a power of two.
    """
    segment = struct("offset", "doc_id", "start", "length", "ids")
    n_tokens = col("n_tokens")
    sorted_segments = col("pieces")
    pad_length = (
        when(bit_count(n_tokens) == 1, 0).otherwise(length - n_tokens).cast("int")
    )
    padding = repeat(lit(pack_token_ids([pad_id]).hex()), pad_length)
    ids = unhex(
        concat_ws("", transform(sorted_segments, lambda s: F.hex(s["ids"])), padding)
    )
    boundaries = transform(sorted_segments, lambda s: s.dropFields("ids"))
    return (
        segments.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            sort_array(collect_list(segment)).alias("pieces"),
        )
        .select(
            "sequence_id", n_tokens, ids.alias("ids"), boundaries.alias("boundaries")
        )
    )


def _encode_partition(
    batches: Iterator[pa.RecordBatch], definition: str, end_id: int
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    packed_end_id = pack_token_ids([end_id])
    encoder, offset = None, 0
    for batch in batches:
        encoder = encoder or ChunkEncoder(load_tokenizer(definition))
        for rows in iter_slices(batch["text"]):
            ids = pc.binary_join_element_wise(
                encoder(batch["text"][rows]), packed_end_id, b""
            )
            token_counts = (
                pc.binary_length(ids).to_numpy().astype(np.int64) // ID_TYPE.itemsize
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][rows],
                    "part": np.full(len(ids), partition_id, np.int32),
                    "before": offset + np.cumsum(token_counts) - token_counts,
                    "doc_tokens": token_counts,
                    "ids": ids,
                }
            )
            offset += int(token_counts.sum())


def _integer_divide(value: Column, divisor: int) -> Column:
    return call_function("div", value, lit(divisor))


def _token_count_to_bytes(n_tokens: Column) -> Column:
    return (n_tokens * ID_TYPE.itemsize).cast("int")
