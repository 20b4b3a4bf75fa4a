"""Python worker utilities for size-bounded batching and caching state across tasks."""

from __future__ import annotations

import os
import sys
from collections.abc import Callable, Collection, Hashable, Iterable, Iterator, Mapping
from itertools import batched, pairwise
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

S = TypeVar("S")
T = TypeVar("T")

# SQL expression for the document text passed to tasks: non-null UTF-8 bytes.
TEXT_BYTES = "binary(coalesce(text, ''))"

SLICE_BYTES = 1 << 20
_WORD_GROUP_BYTES = 1 << 22


def select_id_and_bytes(docs: DataFrame) -> DataFrame:
    return docs.selectExpr("bigint(doc_id) AS doc_id", f"{TEXT_BYTES} AS text")


def slice_by_bytes(
    values: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Return slices of roughly `target_bytes` over a string or binary array, without splitting any value."""
    sizes = pc.binary_length(values).fill_null(0).to_numpy()
    slice_ids = (np.cumsum(sizes) - sizes) // target_bytes
    bounds = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(values)]
    return (slice(start, stop) for start, stop in pairwise(bounds) if stop > start)


def map_rows(
    df: DataFrame,
    transform: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str,
    batch_rows: int = 256,
    as_numpy: Collection[str] = (),
) -> DataFrame:
    """Apply `transform` to each partition's row tuples, using Arrow batches of `batch_rows` rows.

    Array columns listed in `as_numpy` are passed as NumPy arrays instead of lists and must not contain nulls.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def convert_column(name: str, column: pa.Array) -> list:
        if name in as_numpy:
            return [cell.values.to_numpy(zero_copy_only=False) for cell in column]
        return column.to_pylist()

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, len(batch), batch_rows):
                yield from zip(
                    *map(
                        convert_column,
                        batch.schema.names,
                        batch.slice(start, batch_rows).columns,
                    )
                )

    def transform_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for output_rows in batched(transform(iter_rows(batches)), batch_rows):
            yield pa.record_batch(list(zip(*output_rows)), schema=arrow_schema)

    return df.mapInArrow(transform_partition, spark_schema)


def cache_per_worker(
    spark: SparkSession, factory: Callable[[S], T], source: S
) -> Callable[[], T]:
    """Broadcast `source` and return a getter that computes and caches `factory(source)` once per Python worker."""
    broadcast = spark.sparkContext.broadcast({"source": source})

    def get_or_create() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(cache["source"])
        return cache["built"]

    return get_or_create


def read_vocabulary(file: str) -> bytes:
    """Read a tokenizer file by path, or by bare filename from `TOKENIZER_DIR`. Executors do not need a copy."""
    return (
        Path(file) if os.path.dirname(file) else Path(os.environ["TOKENIZER_DIR"], file)
    ).read_bytes()


def batch_documents(
    rows: Iterable[tuple[int | None, bytes]],
) -> Iterator[tuple[list[int | None], list[bytes]]]:
    """Group `select_id_and_bytes` rows into (ids, texts) batches large enough for most words to repeat."""
    doc_ids, texts, batch_bytes = [], [], 0
    for doc_id, text in rows:
        doc_ids.append(doc_id)
        texts.append(text)
        if (batch_bytes := batch_bytes + sys.getsizeof(text)) >= _WORD_GROUP_BYTES:
            yield doc_ids, texts
            doc_ids, texts, batch_bytes = [], [], 0
    if texts:
        yield doc_ids, texts


def translate_words(words: pa.ListArray, lookup: Mapping[bytes, bytes]) -> list[bytes]:
    """Map each word through `lookup` and concatenate the results for each list.

    Each distinct word is looked up once in Python, in sorted order to improve cache locality for similar words.
    """
    encoded = pc.dictionary_encode(words.flatten().cast(pa.binary()))
    order = pc.sort_indices(encoded.dictionary)
    distinct_words = encoded.dictionary.take(order).to_numpy(zero_copy_only=False)
    mapped_values = pa.array(
        [lookup[word] for word in distinct_words], pa.binary()
    ).take(pc.sort_indices(order))
    return pc.binary_join(
        pa.ListArray.from_arrays(words.offsets, mapped_values.take(encoded.indices)),
        b"",
    ).to_pylist()


class BoundedCache(dict):
    """Memoize `compute(key)` for up to `capacity` short keys, with plain dict lookup speed.

    Frequent keys tend to appear early, so a full cache rejects new entries instead of evicting old ones. It is cleared
    once rejections reach several times its capacity, in case the key distribution has changed.
    """

    LONGEST_KEY = 48
    PATIENCE = 8

    def __init__(self, compute: Callable[[Hashable], object], capacity: int):
        super().__init__()
        self.compute = compute
        self.capacity = capacity
        self.turned_away = 0

    def __missing__(self, key):
        value = self.compute(key)
        if len(self) < self.capacity:
            if len(key) <= self.LONGEST_KEY:
                self[key] = value
        elif self.turned_away < self.PATIENCE * self.capacity:
            self.turned_away += 1
        else:
            self.clear()
            self.turned_away = 0
        return value
