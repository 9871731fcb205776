"""Exact top-k search by inner product in three phases with a uniform threshold.

Vectors are cut into slices of their components; a score is the sum of its slices'
partial scores. (1) One in eight blocks of rows lists its best rows by each slice; their
full scores give each query a cutoff that its k-th best score cannot be below, as the best
of all rows are no worse than those of some. (2) Then all blocks are searched. A row can only
reach the cutoff if one of its s partial scores reaches a uniform s-th of it, so only such
entries are collected. (3) Those are scored exactly and ranked.

Queries and rows meet in blocks of fixed size, so memory does not grow with either.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.session import cut_lineage

QUERY_BLOCK = 2048
ROW_BLOCK = 8192
SLICES = 2
#: One block of rows in so many is searched for the cutoffs.
CUTOFF_BLOCKS = 8
_NONE = -(1 << 62)


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """(ids, vectors padded with zeros to the longest)."""
    lists = table.column("vector").combine_chunks()
    if isinstance(lists, pa.ChunkedArray):
        lists = pa.concat_arrays(lists.chunks)
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), int(sizes.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    return table.column("vec_id").to_numpy(), out


def partial_scores(queries: np.ndarray, rows: np.ndarray, slices: int) -> np.ndarray:
    """(slice, query, row) integer inner products; a shorter vector ends in zeros."""
    width = min(queries.shape[1], rows.shape[1])
    q, r = queries[:, :width], rows[:, :width]
    top = float(np.abs(q).max(initial=0)) * float(np.abs(r).max(initial=0)) * width
    if top < 2**53:
        q, r = q.astype(np.float64), r.astype(np.float64)
    cuts = [width * i // slices for i in range(slices + 1)]
    return np.stack([(q[:, a:b] @ r[:, a:b].T).astype(np.int64) for a, b in zip(cuts, cuts[1:])])


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to the smaller id."""
    if len(scores) > k:
        edge = np.partition(scores, len(scores) - k)[len(scores) - k]
        at = np.flatnonzero(scores >= edge)
    else:
        at = np.arange(len(scores))
    return at[np.lexsort((ids[at], -scores[at]))[:k]]


def top_k(vectors: DataFrame, is_query, k: int = 10, scale: int = 1024) -> DataFrame:
    """(query_id, rank, vec_id, score): the k best rows for each query row of ``vectors``.

    ``vectors`` has vec_id and embedding (an array of numbers); ``is_query`` is a
    condition on them. Components become floor(scale * x). A query's own row is no
    candidate. Rows with a null id, a null vector or a component that is null or not
    finite take no part; rows that repeat an id count once, with the least vector. With
    fewer than k candidates all are returned. Other columns are ignored.
    """
    x = F.col("embedding")
    usable = x.isNotNull() & F.col("vec_id").isNotNull() & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v.cast("double")) < float("inf")))
    whole = vectors.where(usable).select(F.col("vec_id").cast("long"), F.transform(x, lambda v: F.floor(v.cast("double") * scale)).alias("vector"))
    rows = cut_lineage(whole.groupBy("vec_id").agg(F.min("vector").alias("vector")))
    queries = rows.where(is_query)
    n_rows, n_queries = rows.count(), queries.count()
    row_blocks, query_blocks = max(1, math.ceil(n_rows / ROW_BLOCK)), max(1, math.ceil(n_queries / QUERY_BLOCK))

    def spread(table: DataFrame, own: str, own_count: int, other: str, other_count: int) -> DataFrame:
        table = table.select(*(F.col(c).alias(c) for c in table.columns))  # own column identities, as rows meet rows
        return table.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(own_count))).withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_count - 1).cast("long"))))

    def scored(asked: DataFrame, one_in: int, function) -> DataFrame:
        chosen = F.col("r") % one_in == 0
        blocks = spread(asked, "q", query_blocks, "r", row_blocks).where(chosen).groupBy("q", "r")
        by_rows = spread(rows, "r", row_blocks, "q", query_blocks).where(chosen).groupBy("q", "r")
        return blocks.cogroup(by_rows).applyInArrow(function, "query_id long, vec_id long, score long")

    def entries(found: list[tuple[np.ndarray, ...]]) -> pa.Table:
        columns = [np.concatenate([f[i] for f in found]) if found else np.zeros(0, np.int64) for i in range(3)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    def gather(asked: pa.Table, block: pa.Table) -> pa.Table:
        if not asked.num_rows or not block.num_rows:
            return entries([])
        (query_ids, q), (ids, r) = _matrix(asked), _matrix(block)
        parts, found = partial_scores(q, r, SLICES), []
        totals = parts.sum(axis=0)
        for i, query in enumerate(query_ids):
            other = np.flatnonzero(ids != query)
            listed = np.unique(np.concatenate([other[_best(part[i, other], ids[other], k)] for part in parts]))
            listed = listed[_best(totals[i, listed], ids[listed], k)]
            found.append((np.full(len(listed), query), ids[listed], totals[i, listed]))
        return entries(found)

    def resolve(asked: pa.Table, block: pa.Table) -> pa.Table:
        if not asked.num_rows or not block.num_rows:
            return entries([])
        (query_ids, q), (ids, r) = _matrix(asked), _matrix(block)
        parts, found = partial_scores(q, r, SLICES), []
        for i, (query, cutoff) in enumerate(zip(query_ids, asked.column("cutoff").to_pylist())):
            enough = np.flatnonzero((parts[:, i].max(axis=0) * SLICES >= cutoff) & (ids != query))
            totals = parts[:, i, enough].sum(axis=0)
            enough, totals = enough[totals >= cutoff], totals[totals >= cutoff]
            best = _best(totals, ids[enough], k)
            found.append((np.full(len(best), query), ids[enough[best]], totals[best]))
        return entries(found)

    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    listed = scored(queries, CUTOFF_BLOCKS, gather).withColumn("rank", F.row_number().over(ranked))
    cutoffs = listed.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("cutoff"))
    asked = queries.join(cutoffs, "vec_id", "left").fillna({"cutoff": _NONE})
    best = scored(asked, 1, resolve).withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
    return best.select("query_id", "rank", "vec_id", "score")
