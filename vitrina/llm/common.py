"""Plumbing shared by the corpus operators: Arrow passes over text, stored
intermediate tables and word hashing."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from vitrina.session import ensure_workers_can_import, new_run_folder

#: Text that one step of an Arrow pass holds as Python objects.
SLICE_BYTES = 4 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table into the shared checkpoint folder and read it back, so
    that losing an executor never repeats the work before it."""
    path = new_run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(batch: pa.RecordBatch, column: int, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the text of each piece stays near ``limit`` bytes."""
    sizes = pa.compute.fill_null(pa.compute.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    start, held = 0, 0
    for i, size in enumerate(sizes):
        if held and held + size > limit:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += int(size)
    if start < batch.num_rows:
        yield batch.slice(start)


_KEPT: dict[str, object] = {}


def kept_in_worker(name: str, build: Callable[[], object]) -> object:
    """What ``build`` made in an earlier task of this Python worker, or makes now."""
    if name not in _KEPT:
        _KEPT.clear()
        _KEPT[name] = build()
    return _KEPT[name]


def with_text_columns(df: DataFrame, text_col: str, added: T.StructType,
                      start: Callable[[], Callable[[list[str]], list[pa.Array]]], keeps: str | None = None) -> DataFrame:
    """Append columns computed from a text column; every row stays.

    An existing column of the same name as a new one is replaced.

    ``start`` runs once per task and returns a function from texts (null read
    as empty) to one Arrow array per added column. Workers live on between jobs:
    whatever else they still keep than ``keeps`` is let go first."""
    ensure_workers_can_import(df.sparkSession)
    new_names = {f.name.lower() for f in added.fields}
    df = df.select(*[c for c in df.columns if c.lower() not in new_names])
    at = df.columns.index(text_col)
    schema = T.StructType(df.schema.fields + added.fields)
    names = [f"c{i}" for i in range(len(schema.fields))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if keeps not in _KEPT:
            _KEPT.clear()
        compute = start()
        for batch in batches:
            for part in slices(batch, at):
                new = compute([x or "" for x in part.column(at).to_pylist()])
                yield pa.RecordBatch.from_arrays([*part.columns, *new], names=names)

    positional = T.StructType([T.StructField(n, f.dataType, True) for n, f in zip(names, schema.fields)])
    return df.mapInArrow(run, positional).toDF(*schema.names)


class WordIds(defaultdict):
    """Numbers words in the order they are first seen."""

    def __init__(self) -> None:
        super().__init__(count().__next__)

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def words(text: str) -> list[bytes]:
    """Runs of anything but ASCII white space, with A-Z in lower case."""
    return text.encode("utf-8").lower().split()


def word_hashes(distinct) -> np.ndarray:
    """64-bit hashes of words."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct))

