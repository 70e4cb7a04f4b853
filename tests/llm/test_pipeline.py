import struct

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
        "kept": pa.string(),
    }
)


def run(spark, data_dir, rows):
    pq.write_table(pa.Table.from_pylist(rows, SCHEMA), data_dir / "documents.parquet")
    return corpus_pipeline.run_pipeline(spark, str(data_dir))


def test_empty_input(spark, tmp_path):
    assert run(spark, tmp_path, []).isEmpty()
