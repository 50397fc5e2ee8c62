"""Texts compressed one by one, so that shuffles of whole documents take less disk.

Zstandard halves a text where the fast codec that Spark uses for its shuffle files saves a third.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

# Bytes in front of each compressed text that tell its size.
SIZE_BYTES = 8


def packed(docs: DataFrame) -> DataFrame:
    """``docs`` (id, text) with the texts compressed; null texts stay null."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd")
        for batch in batches:
            texts = (t.as_buffer() for t in batch.column(1).cast(pa.large_binary()))
            texts = [None if t is None else t.size.to_bytes(SIZE_BYTES, "little") + codec.compress(t, asbytes=True) for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.binary())], names=["id", "text"])

    return docs.select("id", "text").mapInArrow(run, "id bigint, text binary")


def unpacked(column: pa.Array) -> pa.Array:
    """The texts of a column made by ``packed``."""
    codec = pa.Codec("zstd")
    texts = [None if t is None else codec.decompress(t[SIZE_BYTES:], int.from_bytes(t[:SIZE_BYTES], "little"), asbytes=True)
             for t in column.to_pylist()]
    return pa.array(texts, pa.large_binary()).cast(pa.large_string())
