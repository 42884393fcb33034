"""Exact top-k search by inner product over integer vectors, pruned block by block.

Vectors are dealt into shards of document ranges, each cut into blocks.  A block's largest and
smallest value of every term (vector component) bound the score that any of its documents can
reach.  Each query visits a shard's blocks from the highest bound down, scores them through
the block's forward index, and stops once a bound is below its k-th best score so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fareline.llm.tables import keep, map_arrow

BLOCK_ROWS = 256
SHARD_ROWS = 4096
PACK = "pack long, ids binary, sizes binary, terms binary"


def _pack(rows: int):
    """Pack up to `rows` vectors into one row: ids, vector lengths and terms as 64-bit integers."""

    def packed(number: int, held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        terms = table["terms"].combine_chunks()
        values = [table["vec_id"].to_numpy(), np.diff(terms.offsets.to_numpy()), terms.flatten().to_numpy()]
        return pa.RecordBatch.from_pydict({"pack": pa.array([number], pa.int64()), **{
            name: pa.array([np.ascontiguousarray(v, np.int64).tobytes()], pa.binary())
            for name, v in zip(("ids", "sizes", "terms"), values, strict=True)}})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count, number = [], 0, TaskContext.get().partitionId() << 32
        for batch in batches:
            while len(batch):
                part = batch.slice(0, rows - count)
                batch = batch.slice(len(part))
                held.append(part)
                count += len(part)
                if count == rows:
                    yield packed(number, held)
                    held, count, number = [], 0, number + 1
        if held:
            yield packed(number, held)

    return run


def _unpack(ids: bytes, sizes: bytes, terms: bytes, width: int) -> tuple[np.ndarray, np.ndarray]:
    """ids and a dense matrix; missing terms of shorter vectors are 0."""
    ids, sizes = np.frombuffer(ids, np.int64), np.frombuffer(sizes, np.int64)
    matrix = np.zeros((len(ids), width), np.int64)
    matrix[np.arange(width) < sizes[:, None]] = np.frombuffer(terms, np.int64)
    return ids, matrix


def search_shard(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> pd.DataFrame:
    """The k best of a shard for each query, scoring only blocks whose bound reaches the k-th score."""
    blocks = [slice(i, i + BLOCK_ROWS) for i in range(0, len(ids), BLOCK_ROWS)]
    high, low = (np.stack([f(vectors[b], axis=0) for b in blocks]) for f in (np.max, np.min))
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    order = np.argsort(-bounds, axis=1, kind="stable")
    nothing = np.iinfo(np.int64).min
    scores = np.full((len(queries), k), nothing)
    found = np.full((len(queries), k), np.iinfo(np.int64).max)
    active = np.arange(len(queries))
    for turn in range(len(blocks)):
        block = order[active, turn]
        going = bounds[active, block] >= scores[active, -1]
        active, block = active[going], block[going]
        for b in np.unique(block):
            rows = active[block == b]
            own = queries[rows] @ vectors[blocks[b]].T
            names = np.broadcast_to(ids[blocks[b]], own.shape)
            own = np.where(names == query_ids[rows, None], nothing, own)
            own, names = np.hstack([scores[rows], own]), np.hstack([found[rows], names])
            best = np.lexsort((names, np.where(own == nothing, 1, -own), own == nothing), axis=1)[:, :k]
            scores[rows], found[rows] = np.take_along_axis(own, best, 1), np.take_along_axis(names, best, 1)
    real = scores != nothing
    return pd.DataFrame({"query_id": np.repeat(query_ids, real.sum(axis=1)), "vec_id": found[real], "score": scores[real]})


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the k best vectors for every query.

    Both tables hold vec_id and terms (array of long).  A query's own vec_id is no candidate,
    fewer candidates than k give fewer rows, and ties go to the smaller vec_id.  Rows with a
    null id, null terms or a null among them take no part; shorter vectors count as ending in
    zeros; repeated rows are candidates each.  Query rows that share a vec_id are one query, with the
    smallest of their terms.  An empty table gives an empty result.  Scores must fit 64 bits.
    """
    whole = F.col("vec_id").isNotNull() & F.col("terms").isNotNull() & ~F.exists("terms", lambda x: x.isNull())
    vectors, queries = (t.filter(F.coalesce(whole, F.lit(False))).select("vec_id", "terms") for t in (vectors, queries))
    # Vectors that lead in the same term lie in the same ranges, which lowers the blocks' bounds.
    sizes = F.transform("terms", lambda x: F.abs(x))
    shards = keep(vectors.withColumn("lead", F.array_position(sizes, F.array_max(sizes)))
                  .repartitionByRange("lead", "vec_id").sortWithinPartitions("lead", "vec_id")
                  .select("vec_id", "terms").transform(map_arrow, _pack(SHARD_ROWS), PACK))
    queries = queries.groupBy("vec_id").agg(F.min("terms").alias("terms"))
    asked = keep(queries.transform(map_arrow, _pack(SHARD_ROWS), PACK))

    # Every shard meets every pack of queries once, in the task of that pair.
    def dealt(table: DataFrame, own: str, own_slots: int, other: str, other_slots: int) -> DataFrame:
        return (table.withColumn(own, F.pmod(F.xxhash64("pack"), F.lit(own_slots)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_slots - 1).cast("long")))))

    n_shards, n_asked = max(shards.count(), 1), max(asked.count(), 1)

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")]
        width = max([int(np.frombuffer(s, np.int64).max()) for s in (*left["sizes"], *right["sizes"])], default=0)
        for q in right.itertuples():
            query_ids, matrix = _unpack(q.ids, q.sizes, q.terms, width)
            found += [search_shard(*_unpack(s.ids, s.sizes, s.terms, width), query_ids, matrix, k) for s in left.itertuples()]
        return pd.concat(found)

    found = (dealt(shards, "shard", n_shards, "part", n_asked).groupBy("shard", "part")
             .cogroup(dealt(asked, "part", n_asked, "shard", n_shards).groupBy("shard", "part"))
             .applyInPandas(search, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def quantise(embedding: str, scale: int = 256) -> Column:
    """floor(scale * x) of every component as long; null if the vector holds a null or non-finite one."""
    finite = F.forall(embedding, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale).cast("long")))
