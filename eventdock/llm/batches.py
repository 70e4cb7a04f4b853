"""Apply vectorized functions to a string or binary column in Arrow batches of a few megabytes."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

SLICE_BYTES = 4 << 20
SLICE_ROWS = 10_000

Converter = Callable[[pa.Array], pa.Array | list]


def iter_slices(values: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices bounded by byte size and row count. An oversized value gets its own slice."""
    sizes = pc.binary_length(values).fill_null(0).to_numpy()
    offsets = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    start = 0
    while start < len(values):
        byte_limit_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        stop = min(max(byte_limit_stop, start + 1), start + SLICE_ROWS)
        yield slice(start, stop)
        start = stop


def converted(
    column: Column, converter_factory: Callable[[], Converter], return_type: pa.DataType
) -> Column:
    """Apply a converter as an Arrow UDF, calling ``converter_factory`` once per non-empty task."""

    def convert_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        converter = None
        for batch in batches:
            converter = converter or converter_factory()
            for row_slice in iter_slices(batch):
                yield pa.array(converter(batch[row_slice]), return_type)

    return arrow_udf(convert_batches, from_arrow_type(return_type))(column)


def texts_to_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of an array, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def texts_from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy string array from bytes and offsets. Inverse of :func:`texts_to_buffers`."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int64, copy=False))
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, offsets_buffer, pa.py_buffer(data)
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the words in order, with each word's source row index."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_nonempty = pc.not_equal(pc.binary_length(words), 0)
    return (
        words.filter(is_nonempty),
        pc.list_parent_indices(word_lists).filter(is_nonempty).to_numpy(),
    )
