"""Approximate nearest neighbours by inner product: probed lists and an adaptive scan of dimensions.

Vectors are kept in lists around centres.  A query is compared with the lists whose
centres suit it best.  In a list, randomly rotated vectors are scanned a block of
dimensions at a time.  After a rotation the first dimensions are a fair sample of all,
so the partial product of a vector that is good enough has a known mean and spread: a
test abandons a candidate as soon as its partial product is too low for that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MOST_LISTS = 4_096
# The centres are fitted on about so many vectors a list; every vector is then indexed.
SAMPLE_PER_LIST = 32
# Queries compared with all vectors, to learn how many lists a search must probe.
TRIAL_QUERIES = 256
# Vectors and queries that one task compares at a time.
BLOCK_VECTORS, BLOCK_QUERIES = 4_096, 512
DIMENSION_BLOCK = 8
# A candidate is abandoned when its partial product is so many deviations below that of one at the bar.
DEVIATIONS = 3.0


def usable_vectors(rows: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """``id`` and ``v`` of vectors that can be compared: finite, not zero, of the most common length; one row an id."""
    v = F.col(vector)
    fine = (F.col(vec_id).isNotNull() & F.forall(v, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
            & F.exists(v, lambda x: x != 0))
    rows = rows.filter(fine).select(F.col(vec_id).alias("id"), v.alias("v")).groupBy("id").agg(F.min("v").alias("v"))
    lengths = rows.groupBy(F.size("v").alias("d")).count().orderBy(F.desc("count"), "d").first()
    return rows.filter(F.size("v") == (lengths.d if lengths else 0))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def fit_centres(vectors: DataFrame, n: int, seed: int) -> np.ndarray:
    """Centres of about sqrt(n) / 2 lists, at most ``MOST_LISTS``, from a hashed sample of bounded size."""
    lists = int(min(MOST_LISTS, max(1, n**0.5 // 2)))
    share = min(1.0, lists * SAMPLE_PER_LIST / n)
    sample = vectors.filter(F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1_000_000)) < max(1, int(share * 1_000_000)))
    sample = sample.select(array_to_vector(F.col("v").cast("array<double>")).alias("features")).persist()
    try:
        if lists == 1 or sample.isEmpty():
            return np.zeros((1, len(vectors.first().v)))
        return np.array(KMeans(k=lists, maxIter=5, initMode="random", seed=seed).fit(sample).clusterCenters())
    finally:
        sample.unpersist()


def _with_list(vectors: DataFrame, centres: np.ndarray, id_type: str, v_type: str) -> DataFrame:
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        half = (centres * centres).sum(axis=1) / 2
        for batch in batches:
            near = (_matrix(batch.column("v")) @ centres.T - half).argmax(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(near.astype(np.int32))], ["id", "v", "list"])

    return vectors.mapInArrow(place, f"id {id_type}, v {v_type}, list int")


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of rows, added from the first dimension to the last: equal vectors get equal scores."""
    total = np.zeros(len(a))
    for d in range(a.shape[1]):
        total += a[:, d] * b[:, d]
    return total


def best_of(query: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores of each query, ties to the smaller id."""
    order = np.lexsort((ids, -score, query))
    first = np.searchsorted(query[order], query[order])
    return order[np.arange(len(order)) - first < k]


def scan(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, bar: np.ndarray, k: int,
         rotation: np.ndarray, deviations: float = DEVIATIONS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best vectors of each query that can reach its ``bar``: positions in both, and exact scores."""
    turned_q, turned_v = queries @ rotation, np.ascontiguousarray((vectors @ rotation).T)  # vectors lie in columns
    dims = len(turned_v)
    long_q, long_v = np.sqrt((turned_q**2).sum(axis=1)), np.sqrt((turned_v**2).sum(axis=0))

    def least(cut: int, q: np.ndarray, v: np.ndarray) -> np.ndarray:
        """What a candidate at the bar has nearly always reached after ``cut`` of the dimensions."""
        share, reach = cut / dims, long_q[q] * long_v[v]
        spread = np.sqrt(share * (1 - share) / dims * (reach**2 + np.minimum(np.abs(bar[q]), reach) ** 2))
        return bar[q] * share - deviations * spread - 1e-9 * reach

    own = query_ids[:, None] == ids[None, :]
    everyone = (np.arange(len(queries))[:, None], np.arange(len(ids))[None, :])
    partial, cut, alive = np.zeros(own.shape), 0, ~own
    while cut < dims and 4 * alive.sum() > alive.size:  # most are still there: whole blocks of columns
        upto = min(cut + DIMENSION_BLOCK, dims)
        partial += turned_q[:, cut:upto] @ turned_v[cut:upto]
        if not cut and len(ids) > k:  # the most promising ones, compared in full, raise the bar
            likely = np.argpartition(np.where(own, np.inf, -partial), k - 1, axis=1)[:, :k]
            full = products(np.repeat(queries, k, axis=0), vectors[likely.ravel()]).reshape(-1, k)
            full[np.take_along_axis(own, likely, 1)] = -np.inf
            bar = np.maximum(bar, full.min(axis=1))
        cut = upto
        alive &= partial >= least(cut, *everyone)
    q, v = np.nonzero(alive)
    partial = partial[q, v]
    while cut < dims:  # few are left: each pair by itself
        upto = min(cut + DIMENSION_BLOCK, dims)
        for d in range(cut, upto):
            partial += turned_q[q, d] * turned_v[d, v]
        cut = upto
        kept = partial >= least(cut, q, v)
        q, v, partial = q[kept], v[kept], partial[kept]
    score = products(queries[q], vectors[v])
    best = best_of(q, score, ids[v], k)
    return q[best], v[best], score[best]


def _search(index: DataFrame, probes: DataFrame, k: int, rotation: np.ndarray, id_type: str) -> DataFrame:
    """``query_id``, ``vec_id`` and ``score`` of the best candidates in the lists that each query probes.

    Large lists and lists with many queries are cut into blocks, and every block
    of vectors meets every block of queries in a task of its own.
    """
    def pieces(rows: DataFrame, most: int, name: str) -> DataFrame:
        return rows.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / most).cast("int").alias(name))

    # One row a list, of which there are at most MOST_LISTS.
    sizes = F.broadcast(pieces(index, BLOCK_VECTORS, "nv").join(pieces(probes, BLOCK_QUERIES, "nq"), "list"))

    def dealt(rows: DataFrame, own: str, n_own: str, other: str, n_other: str) -> DataFrame:
        return (rows.join(sizes, "list").withColumn(own, F.pmod(F.xxhash64("id"), F.col(n_own)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(n_other) - 1))).drop("nv", "nq"))

    def compare(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        if not len(vectors) or not len(queries):
            return pa.table({"query_id": vectors["id"].slice(0, 0), "vec_id": vectors["id"].slice(0, 0),
                             "score": pa.array([], pa.float64())})
        vectors, queries = vectors.combine_chunks(), queries.combine_chunks()
        ids, query_ids = (np.asarray(t["id"].to_pandas()) for t in (vectors, queries))
        q, v, score = scan(_matrix(queries["v"].combine_chunks()), query_ids, _matrix(vectors["v"].combine_chunks()), ids,
                           queries["bar"].to_numpy(), k, rotation)
        return pa.table({"query_id": queries["id"].take(pa.array(q)), "vec_id": vectors["id"].take(pa.array(v)), "score": score})

    keys = ["list", "block", "chunk"]
    left = dealt(index, "block", "nv", "chunk", "nq").groupBy(*keys)
    right = dealt(probes, "chunk", "nq", "block", "nv").groupBy(*keys)
    return left.cogroup(right).applyInArrow(compare, f"query_id {id_type}, vec_id {id_type}, score double")


def _top(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def _lists_in_order(queries: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argsort(-(queries @ centres.T), axis=1, kind="stable")


def lists_to_probe(index: DataFrame, centres: np.ndarray, k: int, recall: float, seed: int) -> int:
    """How many lists hold ``recall`` of the true neighbours, found by comparing some queries with all vectors."""
    trial = index.orderBy(F.xxhash64("id", F.lit(seed + 1)), "id").limit(TRIAL_QUERIES).select("id", "v").toArrow().combine_chunks()
    queries, query_ids = _matrix(trial["v"].combine_chunks()), np.asarray(trial["id"].to_pandas())

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, ids = queries @ _matrix(batch.column("v")).T, np.asarray(batch.column("id").to_pandas())
            scores[query_ids[:, None] == ids[None, :]] = -np.inf
            best = np.argpartition(-scores, min(k, len(ids)) - 1, axis=1)[:, :k]
            q = np.repeat(np.arange(len(queries)), best.shape[1])
            yield pa.RecordBatch.from_arrays([
                pa.array(q), pa.array(scores[q, best.ravel()]), batch.column("id").take(pa.array(best.ravel())),
                batch.column("list").take(pa.array(best.ravel()))], ["query_id", "score", "vec_id", "list"])

    id_type = index.schema["id"].dataType.simpleString()
    true = _top(index.mapInArrow(compare, f"query_id long, score double, vec_id {id_type}, list int"), k)
    true = true.filter(F.col("score") > float("-inf")).select("query_id", "list").toArrow()
    order = _lists_in_order(queries, centres)
    turns = np.sort(order.argsort(axis=1)[true["query_id"].to_numpy(), true["list"].to_numpy()])
    return int(turns[int(np.ceil(recall * len(turns))) - 1]) + 1 if len(turns) else len(centres)


def nearest_vectors(rows: DataFrame, is_query: str, k: int = 20, vector: str = "embedding", vec_id: str = "vec_id",
                    recall: float = 0.95, seed: int = 1) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k`` largest inner products found for each query.

    ``is_query`` is a condition on ``id``, the vector's id; all vectors but the query's own
    are candidates.  Scores are exact, equal ones go to the smaller id.  Trial queries compared with all
    vectors decide how many lists are probed for the wanted ``recall``.  A query
    probes on until its lists hold ``k`` candidates, so a small table gives all.

    Null and zero vectors, those with null or non-finite components, of a rare
    length or without an id take no part.  Rows that share an id count once, with
    the smallest vector.  Other columns play no part.
    """
    vectors = usable_vectors(rows, vec_id, vector).checkpoint()
    id_type, v_type = (vectors.schema[c].dataType.simpleString() for c in ("id", "v"))
    n = vectors.count()
    if not n:
        return rows.sparkSession.createDataFrame([], f"query_id {id_type}, rank int, vec_id {id_type}, score double")
    centres = fit_centres(vectors, n, seed)
    index = _with_list(vectors, centres, id_type, v_type).checkpoint()
    sizes = np.zeros(len(centres), np.int64)
    for r in index.groupBy("list").count().collect():  # at most MOST_LISTS rows
        sizes[r["list"]] = r["count"]
    probed = lists_to_probe(index, centres, k, recall, seed)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, BLOCK_QUERIES) for whole in batches for at in range(0, len(whole), BLOCK_QUERIES)):
            order = _lists_in_order(_matrix(batch.column("v")), centres)
            short = (sizes[order].cumsum(axis=1) < k + 1).sum(axis=1) + 1
            counts = np.minimum(np.maximum(short, probed), len(centres))
            row, turn = np.nonzero(np.arange(len(centres))[None, :] < counts[:, None])
            for at in range(0, len(row), 10_000):
                r, t = row[at:at + 10_000], turn[at:at + 10_000]
                yield pa.RecordBatch.from_arrays([
                    batch.column("id").take(pa.array(r)), batch.column("v").take(pa.array(r)),
                    pa.array(order[r, t].astype(np.int32)), pa.array(t.astype(np.int32))], ["id", "v", "list", "turn"])

    rng = np.random.default_rng(seed)
    rotation, _ = np.linalg.qr(rng.normal(size=(centres.shape[1],) * 2))
    probes = index.filter(is_query).select("id", "v").mapInArrow(probe, f"id {id_type}, v {v_type}, list int, turn int")
    # The best list sets the bar that candidates of the others have to reach.
    first = probes.filter("turn = 0").withColumn("bar", F.lit(float("-inf")))
    first = _top(_search(index, first, k, rotation, id_type), k).drop("rank").checkpoint()
    bars = first.groupBy(F.col("query_id").alias("id")).agg(
        F.when(F.count(F.lit(1)) == k, F.min("score")).otherwise(float("-inf")).alias("bar"))
    others = probes.filter("turn > 0").join(bars, "id", "left").fillna(float("-inf"), ["bar"])
    found = first.unionByName(_search(index, others, k, rotation, id_type))
    return _top(found, k).select("query_id", "rank", "vec_id", "score")
