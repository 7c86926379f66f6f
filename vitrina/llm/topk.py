"""Exact top-k search by inner product with the threshold algorithm.

Vectors are dealt into blocks. In a block, every dimension has its own list of
vectors, sorted by that component. A query walks the lists of its dimensions in
step, from the end that its own component favours, and scores whatever it
meets. What it has not met yet can score at most the sum of the components now
reached, each times the query's; the walk stops once that bound is below the
k-th best score. The blocks' results are merged per query.

Components are scaled, rounded down and scored as integers, so ties are exact
and go to the smaller id. Vectors that are null, of another length than most,
or hold null or non-finite components take no part. Rows of equal ids are
separate candidates; a query never gets rows of its own id."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrina.llm.common import read_table, stored
from vitrina.session import ensure_workers_can_import

#: Vectors and queries that meet in one task.
BLOCK, QUERY_BLOCK = 16_384, 2_048
SCALE = 256


def block_top(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int,
              step: int = 64) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each query's best k candidates of a block: query id, ids, scores.

    ``step`` is how many entries of each list are read before the bound is
    checked again; it doubles as the walk goes on."""
    n, dims = vectors.shape
    rising = np.argsort(vectors, axis=0, kind="stable")
    lists = np.take_along_axis(vectors, rising, 0)
    largest = float(np.abs(vectors).max(initial=0)) * float(np.abs(queries).max(initial=0)) * dims
    # Floating-point products are faster, and exact as long as no sum leaves the range of whole numbers.
    exact = np.float32 if largest < 2 ** 24 else np.float64 if largest < 2 ** 53 else np.int64
    table = vectors.astype(exact)
    for query_id, query in zip(query_ids, queries):
        used = np.flatnonzero(query)
        up = query[used] > 0
        met = ids == query_id
        found_ids, found = np.zeros(0, np.int64), np.zeros(0, np.int64)
        depth, stride, scores = 0, step, None
        while depth < n:
            reach = min(n, depth + stride)
            fresh = ~met
            if len(used) and reach < n:
                rows = np.arange(depth, reach)
                here = np.zeros(n, bool)
                here[rising[np.where(up, n - 1 - rows[:, None], rows[:, None]), used]] = True
                fresh &= here
            else:
                reach = n
            new = np.flatnonzero(fresh)
            met |= fresh
            if scores is None and len(new) * 16 > n:  # so many that one product over the block costs less
                scores = table @ query.astype(exact)
            more = (table[new] @ query.astype(exact) if scores is None else scores[new]).astype(np.int64)
            if len(more) > k:
                high = more >= np.partition(more, len(more) - k)[len(more) - k]
                new, more = new[high], more[high]
            found_ids, found = np.concatenate([found_ids, ids[new]]), np.concatenate([found, more])
            best = np.lexsort((found_ids, -found))[:k]
            found_ids, found = found_ids[best], found[best]
            if reach < n and len(found) == k:
                bound = (lists[np.where(up, n - reach, reach - 1), used] * query[used]).sum()
                if bound < found[-1]:
                    break
            depth, stride = reach, stride * 2
        yield query_id, found_ids, found


def search(candidates: DataFrame, queries: DataFrame, k: int, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """The ``k`` best candidates of every query: query_id, rank, id, score."""
    spark = candidates.sparkSession
    ensure_workers_can_import(spark)
    clean = lambda df: df.select(F.col(id_col).cast("long").alias("id"), F.transform(
        vector_col, lambda x: F.floor(x.cast("double") * SCALE)).alias("v"), F.col(vector_col).alias("raw")).where(
        F.col("id").isNotNull() & F.forall("raw", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    ).drop("raw")
    candidates, queries = clean(candidates), clean(queries)
    usual = candidates.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    size = usual["n"] if usual else 0
    candidates, queries = (stored(df.where(F.size("v") == size), "vectors") for df in (candidates, queries))
    blocks, groups = (max(1, ceil(df.count() / most)) for df, most in ((candidates, BLOCK), (queries, QUERY_BLOCK)))
    dealt = lambda df, own, n, other, m: (df.withColumn(own, F.pmod(F.xxhash64("id", "v"), F.lit(n)))
                                          .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(m - 1)).cast("array<bigint>"))))
    left = dealt(candidates, "block", blocks, "group", groups).groupBy("block", "group")
    right = dealt(queries, "group", groups, "block", blocks).groupBy("block", "group")

    def meet(vectors, asked):
        if not vectors.num_rows or not asked.num_rows:
            return pa.table({n: pa.array([], pa.int64()) for n in ("query_id", "id", "score")})
        grid = lambda t: t.column("v").combine_chunks().flatten().to_numpy().reshape(t.num_rows, size)
        found = list(block_top(vectors.column("id").to_numpy(), grid(vectors), asked.column("id").to_numpy(), grid(asked), k))
        return pa.table({"query_id": np.repeat([q for q, _, _ in found], [len(i) for _, i, _ in found]).astype(np.int64),
                         "id": np.concatenate([i for _, i, _ in found]), "score": np.concatenate([s for _, _, s in found])})

    met = left.cogroup(right).applyInArrow(meet, "query_id long, id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return met.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all the others.

    An id with several vectors asks with the smallest of them."""
    vectors = read_table(spark, folder, "embeddings")
    queries = vectors.where("vec_id % 50 = 0").groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    found = search(vectors, queries, 5)
    return found.withColumnRenamed("id", "vec_id")
