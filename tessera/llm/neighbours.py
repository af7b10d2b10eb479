"""Nearest vectors by inner product, with candidates given up after a few dimensions.

Vectors lie in lists around learned centres, and a query looks into the lists
nearest to it.  Large tables have more lists, and how many of them a query needs
is measured on a sample: few where vectors form clusters, most where they don't.
All vectors are turned by one random rotation, after which any part of their
dimensions stands for the rest.  Within a list, inner products are summed over
one block of dimensions at a time, for many queries at once; after each block a
hypothesis test drops the candidates whose remaining dimensions can hardly lift
them among the best.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLE_ROWS = 20_000
LIST_ROWS, QUERY_ROWS = 50_000, 5_000
# The sample gives each centre 40 rows at least; lists of larger tables are split at random.
MIN_LISTS, MAX_LISTS = 32, SAMPLE_ROWS // 40
# Sampled queries look into as many lists as hold this share of their neighbours.
RECALL = 0.97
RECALL_QUERIES = 250

BLOCK_DIMENSIONS = 32
# A candidate is dropped if its other dimensions would have to differ by more
# than this many standard deviations to bring it among the best.
DOUBT = 2.5
# Once fewer candidates than this share are left, they are followed one by one.
FEW = 0.25
# Pairs of query and candidate that are in memory at once.
SCAN_PAIRS, EXACT_PAIRS = 1 << 16, 1 << 14

_FOUND = "query_id long, vec_id long, score double"


@dataclass
class ListIndex:
    rotation: np.ndarray
    centres: np.ndarray

    def nearest_lists(self, vectors: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` lists whose centres have the largest inner product with each direction."""
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        return np.argsort(-(unit @ self.centres.T), axis=1, kind="stable")[:, :n]


def train_index(sample: np.ndarray, lists: int = MIN_LISTS, rounds: int = 10, seed: int = 3) -> ListIndex:
    """A random rotation, and centres of directions by k-means on ``sample``."""
    rng = np.random.default_rng(seed)
    rotation, _ = np.linalg.qr(rng.standard_normal((sample.shape[1], sample.shape[1])))
    unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    centres = unit[rng.choice(len(unit), min(lists, len(unit)), replace=False)]
    for _ in range(rounds):
        own = (unit @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, unit)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 0, sums / np.maximum(length, 1e-12), centres)
    return ListIndex(rotation, centres)


def lists_to_search(index: ListIndex, sample: np.ndarray, k: int, recall: float = RECALL) -> int:
    """How many lists hold the share ``recall`` of the ``k`` nearest vectors of sampled queries.

    The whole table is denser than its sample, so its neighbours lie nearer and
    are found no less often.
    """
    if len(sample) <= k + 1:
        return len(index.centres)
    asked = sample[:RECALL_QUERIES]
    products = asked @ sample.T
    np.fill_diagonal(products, -np.inf)
    near = np.argpartition(-products, k - 1, axis=1)[:, :k]
    own = index.nearest_lists(sample, 1)[:, 0]
    place = np.argsort(index.nearest_lists(asked, len(index.centres)), axis=1)
    return int(np.quantile(np.take_along_axis(place, own[near], axis=1), recall, method="higher")) + 1


def tail_lengths(vectors: np.ndarray) -> np.ndarray:
    """The length of each vector, and of what is left of it after each block of dimensions."""
    squares = np.cumsum((vectors**2)[:, ::-1], axis=1)[:, ::-1]
    return np.sqrt(squares[:, ::BLOCK_DIMENSIONS])


def scan(queries: np.ndarray, vectors: np.ndarray, tails: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a query and a vector that may be among the query's ``k`` largest inner products.

    Returns row numbers of both, in order of the query; ``tails`` holds the
    ``tail_lengths`` of ``vectors``.
    """
    asked = tail_lengths(queries)
    (n, dims), few = vectors.shape, False
    q, v = np.ogrid[: len(queries), :n]
    sums, alive = np.zeros((len(queries), n)), np.ones((len(queries), n), dtype=bool)
    for b, lo in enumerate(range(0, dims, BLOCK_DIMENSIONS)):
        hi = lo + BLOCK_DIMENSIONS
        if few:
            sums = sums + np.einsum("ij,ij->i", queries[q, lo:hi], vectors[v, lo:hi])
        else:
            sums = sums + queries[:, lo:hi] @ vectors[:, lo:hi].T
        left = dims - hi
        if left <= 0 or n <= k:
            continue
        if not few:
            # The k that lead so far set the bar with their full products.
            lead = np.argpartition(-sums, k - 1, axis=1)[:, :k]
            bar = np.einsum("qd,qkd->qk", queries, vectors[lead]).min(axis=1)
            leads = np.zeros_like(alive)
            np.put_along_axis(leads, lead, True, axis=1)
        rest, rest_asked = tails[v, b + 1], asked[q, b + 1]
        seen = np.sqrt(np.maximum(tails[:, 0] ** 2 - tails[:, b + 1] ** 2, 0))[v] * np.sqrt(np.maximum(asked[:, 0] ** 2 - asked[:, b + 1] ** 2, 0))[q]
        # After a random rotation, the angle in the dimensions seen foretells that in the others.
        cosine = np.clip(sums / np.maximum(seen, 1e-300), -1, 1)
        doubt = DOUBT * np.sqrt((1 - cosine**2) * (1 / hi + 1 / left))
        most = sums + rest * rest_asked * np.minimum(cosine + doubt, 1)
        keep = (most >= (bar - 1e-9 * np.abs(bar))[q]) | leads
        if few:
            q, v, sums, leads = q[keep], v[keep], sums[keep], leads[keep]
            continue
        alive = (alive & keep) | leads
        few = np.count_nonzero(alive) < FEW * alive.size
        if few:
            q, v = np.nonzero(alive)
            sums, leads = sums[q, v], leads[q, v]
    # Rounding differs from that of the exact products, so what is about as good stays too.
    slack = 1e-9 * asked[:, 0] * tails[:, 0].max()
    if not few:
        if n > k:
            sums[~alive] = -np.inf
            alive &= sums >= np.partition(sums, n - k, axis=1)[:, n - k, None] - slack[:, None]
        q, v = np.nonzero(alive)
        sums = sums[q, v]
    order = np.lexsort((-sums, q))
    q, v, sums = q[order], v[order], sums[order]
    bounds = np.searchsorted(q, np.arange(len(queries) + 1))
    last = sums[np.minimum(bounds[:-1] + k, bounds[1:]) - 1]
    near = sums >= (last - slack)[q]
    return q[near], v[near]


def _search(k: int, rotation: np.ndarray):
    def run(queries: pa.Table, rows: pa.Table) -> pa.Table:
        none = pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        if not queries.num_rows or not rows.num_rows:
            return none
        wanted, given = _matrix(queries["query"]), _matrix(rows["vector"])
        query_ids, ids = queries["query_id"].to_numpy(), rows["vec_id"].to_numpy()
        turned = given @ rotation
        tails = tail_lengths(turned)
        step = max(1, SCAN_PAIRS // len(given))
        parts = []
        for lo in range(0, len(wanted), step):
            # One more than asked for, since the query may find itself.
            q, v = scan(wanted[lo : lo + step] @ rotation, turned, tails, k + 1)
            q = q + lo
            others = ids[v] != query_ids[q]
            q, v = q[others], v[others]
            cuts = range(0, len(q), EXACT_PAIRS)
            scores = np.concatenate([np.zeros(0), *(exact_products(given[v[c : c + EXACT_PAIRS]], wanted[q[c : c + EXACT_PAIRS]]) for c in cuts)])
            order = np.lexsort((ids[v], -scores, q))
            q, v, scores = q[order], v[order], scores[order]
            best = np.arange(len(q)) - np.searchsorted(q, q) < k
            parts.append((query_ids[q[best]], ids[v[best]], scores[best]))
        found, vec_ids, scores = map(np.concatenate, zip(*parts))
        return pa.table({"query_id": found, "vec_id": vec_ids, "score": scores})

    return run


def exact_products(vectors: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Inner products of rows, added up in the order of the dimensions, so equal vectors always tie."""
    return np.cumsum(vectors * queries, axis=1)[:, -1]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    lists = column.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1).astype(np.float64)


def usable(vector: str) -> Column:
    """Whether a vector has components, all of them finite, and not all zero."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_vectors(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    recall: float = RECALL,
) -> DataFrame:
    """For each row that ``is_query`` marks, the ``k`` other rows found with the largest inner products.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner
    product in double precision; ties go to the smaller id.  Null or zero
    vectors, those with a null or non-finite component and rows with a null id
    take no part, nor do vectors of another length than most have.  Ids should be
    unique: queries that share one share its ``k`` places, where neighbours repeat.

    The index is learned from at most ``SAMPLE_ROWS`` rows, and so is the number
    of lists that a query needs for the share ``recall`` of its neighbours; all
    rows are entered.  Lists and their queries are dealt in blocks of bounded size.
    """
    spark = vectors.sparkSession
    rows = vectors.where(F.col(id_col).isNotNull() & usable(vector_col)).select(
        F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"), is_query.alias("asks")
    )
    common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if common is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("vector") == common["n"])
    sample = rows.select("vec_id", "vector").orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toArrow()
    learned = _matrix(sample["vector"])
    index = train_index(learned, min(max(MIN_LISTS, common["count"] // LIST_ROWS), MAX_LISTS))
    probes = lists_to_search(index, learned, k, recall)
    shared = spark.sparkContext.broadcast(index)

    def lists_of(n: int):
        @F.pandas_udf("array<int>")
        def run(column: pd.Series) -> pd.Series:
            return pd.Series(list(shared.value.nearest_lists(np.array(column.tolist()), n)))

        return run

    placed = rows.withColumn("list", lists_of(1)("vector")[0])
    asking = rows.where("asks").select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"), F.explode(lists_of(probes)("vector")).alias("list"))
    parts = (
        placed.groupBy("list")
        .agg(F.ceil(F.count("*") / LIST_ROWS).cast("int").alias("row_parts"), F.ceil(F.count_if("asks") * probes / QUERY_ROWS).cast("int").alias("query_parts"))
        .withColumn("query_parts", F.greatest("query_parts", F.lit(1)))
    )

    def part(key: str, n: str) -> Column:
        return F.pmod(F.xxhash64(key), F.col(n)).cast("int")

    def every(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(n) - 1))

    dealt = placed.join(parts, "list").select("vec_id", "vector", "list", part("vec_id", "row_parts").alias("row_part"), every("query_parts").alias("query_part"))
    asked = asking.join(parts, "list").select("query_id", "query", F.col("list").alias("query_list"), part("query_id", "query_parts").alias("query_block"), every("row_parts").alias("row_block"))
    blocks = asked.groupBy("query_list", "row_block", "query_block")
    found = blocks.cogroup(dealt.groupBy("list", "row_part", "query_part")).applyInArrow(_search(k, index.rotation), _FOUND)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
