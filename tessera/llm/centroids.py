"""Clustering around centroids, with zone maps over blocks of similar vectors.

Vectors are laid out along a Hilbert curve and cut into blocks.  The smallest box
around a block bounds its distance to every centroid, so most centroids are ruled
out for the whole block; the vectors are compared exactly with the others.  All
arithmetic is on integers, so results do not depend on the order of rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The curve runs through the dimensions that vary most, in cells of 2^CELL_BITS a dimension.
CURVE_DIMENSIONS, CELL_BITS = 7, 9
BLOCK_ROWS = 256
# Beyond this a squared distance might not fit a long.
LARGEST = 2**26


def hilbert_positions(cells: np.ndarray, bits: int) -> np.ndarray:
    """The position along the Hilbert curve of each row of ``cells`` (whole numbers below ``2 ** bits``)."""
    axes = [column.astype(np.int64) for column in cells.T]
    for bit in range(bits - 1, 0, -1):  # undo the turns of the sub-cubes, from the largest
        below = (1 << bit) - 1
        for k in range(len(axes)):
            turned = axes[k] >> bit & 1 == 1
            swap = np.where(turned, 0, (axes[0] ^ axes[k]) & below)
            axes[0] = np.where(turned, axes[0] ^ below, axes[0]) ^ swap
            axes[k] = axes[k] ^ swap
    for k in range(1, len(axes)):  # Gray code
        axes[k] = axes[k] ^ axes[k - 1]
    flip = np.zeros(len(cells), np.int64)
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where(axes[-1] >> bit & 1 == 1, (1 << bit) - 1, 0)
    position = np.zeros(len(cells), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            position = position << 1 | (axis ^ flip) >> bit & 1
    return position


def whole_vectors(rows: DataFrame, vector: str, dims: int, scale: int) -> DataFrame:
    """The rows whose vector has ``dims`` finite components, with each component x as floor(scale * x)."""
    good = (F.size(vector) == dims) & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double") * scale) < LARGEST))
    return rows.filter(good).withColumn(vector, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("int")))


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def zone_blocks(points: DataFrame, dims: int) -> DataFrame:
    """Blocks of neighbouring vectors: ``low`` and ``high`` corners of their box, ``ids`` and ``vectors``.

    ``points`` has ``id`` and ``vector`` (whole numbers).  Equal vectors may spread over
    many blocks, so a very common one fills no single task.
    """
    spread = points.agg(*[f(F.get("vector", F.lit(d))).alias(f"{name}{d}")
                          for d in range(dims) for name, f in (("mean", F.avg), ("sd", F.stddev_pop))]).first()
    used = sorted(range(dims), key=lambda d: (-(spread[f"sd{d}"] or 0), d))[:CURVE_DIMENSIONS]
    mean = np.array([spread[f"mean{d}"] or 0 for d in used])
    width = np.array([spread[f"sd{d}"] or 1 for d in used]) * 6 / 2**CELL_BITS  # three deviations either way
    id_type = points.schema["id"].dataType.simpleString()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = (_matrix(batch.column("vector"), dims)[:, used] - mean) / width + 2**(CELL_BITS - 1)
            cells = np.clip(cells, 0, 2**CELL_BITS - 1).astype(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(hilbert_positions(cells, CELL_BITS))],
                                             ["id", "vector", "position"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                vectors = _matrix(part.column("vector"), dims)
                yield pa.RecordBatch.from_pylist([{
                    "low": vectors.min(axis=0).tolist(), "high": vectors.max(axis=0).tolist(),
                    "ids": part.column("id").to_pylist(), "vectors": vectors.astype("<i4").tobytes()}],
                    pa.schema([("low", pa.list_(pa.int32())), ("high", pa.list_(pa.int32())),
                               ("ids", pa.list_(part.column("id").type)), ("vectors", pa.binary())]))

    placed = points.mapInArrow(place, f"id {id_type}, vector array<int>, position long")
    # The rows' own order splits what is alike in position and id.
    placed = placed.withColumn("row", F.monotonically_increasing_id()).repartitionByRange("position", "id", "row")
    return (placed.sortWithinPartitions("position", "id").select("id", "vector")
            .mapInArrow(cut, f"low array<int>, high array<int>, ids array<{id_type}>, vectors binary"))


def candidates(low: np.ndarray, high: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The numbers of the centroids that can be nearest to some vector of the box, in order."""
    least = np.maximum(np.maximum(low - centres, centres - high), 0)
    most = np.maximum(np.abs(centres - low), np.abs(high - centres))
    return np.flatnonzero((least * least).sum(axis=1) <= (most * most).sum(axis=1).min())


def _nearest(blocks: pa.RecordBatch, centres: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each block its row, its vectors, their nearest centroids (ties: the first) and squared distances."""
    for row in range(len(blocks)):
        low, high = (np.array(blocks.column(name)[row].as_py(), np.int64) for name in ("low", "high"))
        vectors = np.frombuffer(blocks.column("vectors")[row].as_py(), "<i4").reshape(-1, len(low)).astype(np.int64)
        near = candidates(low, high, centres)
        gaps = np.stack([((vectors - centres[k]) ** 2).sum(axis=1) for k in near], axis=1)
        best = gaps.argmin(axis=1)
        yield row, vectors, near[best], gaps[np.arange(len(vectors)), best]


def _moved(blocks: DataFrame, centres: np.ndarray) -> np.ndarray:
    """The floor of each cluster's mean; an empty cluster keeps its centroid."""
    k, dims = centres.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((k, dims), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            for _, vectors, cluster, _ in _nearest(batch, centres):
                np.add.at(sums, cluster, vectors)
                counts += np.bincount(cluster, minlength=k)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"cluster": used.astype(np.int32), "n": counts[used], "sums": list(sums[used])},
                                         pa.schema([("cluster", pa.int32()), ("n", pa.int64()), ("sums", pa.list_(pa.int64()))]))

    parts = blocks.mapInArrow(add_up, "cluster int, n long, sums array<long>")
    totals = (parts.select("cluster", "n", F.posexplode("sums").alias("d", "part")).groupBy("cluster", "d")
              .agg(F.sum("n").alias("n"), F.sum(F.col("part").cast("decimal(38,0)")).alias("total")))
    moved = centres.copy()
    for r in totals.collect():  # one number for each centroid and dimension
        moved[r.cluster, r.d] = int(r.total) // r.n
    return moved


def cluster_vectors(rows: DataFrame, k: int = 16, rounds: int = 3, vector: str = "embedding", vec_id: str = "vec_id",
                    dims: int = 64, scale: int = 64, seed: int = 1) -> DataFrame:
    """One row per vector: its id, ``cluster``, squared ``distance``, ``cluster_inertia``, ``inertia``, ``centroid``.

    A component x counts as floor(``scale`` * x).  The first centroids are the
    vectors with the smallest SHA-256 of ``seed:id`` (ties: the smaller vector; null ids
    last).  Each round assigns all vectors to the nearest centroid, the smaller number
    on a tie, and moves the centroids to the floor of their vectors' mean; then the
    vectors are assigned once more.

    Vectors that are null, of another length or that hold null or non-finite
    components are left out, as are those too long for distances to fit a long
    (components of 2^26 / ``scale`` and more).  Repeated rows count as often as they occur;
    other columns play no part.
    """
    points = whole_vectors(rows.select(F.col(vec_id).alias("id"), F.col(vector).alias("vector")), "vector", dims, scale)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    starts = points.orderBy(order.asc_nulls_last(), "vector").limit(k).select("vector").collect()
    centres = np.array([r.vector for r in starts], np.int64).reshape(-1, dims)
    id_type = points.schema["id"].dataType.simpleString()
    blocks = zone_blocks(points, dims).checkpoint()
    for _ in range(rounds if len(centres) else 0):
        centres = _moved(blocks, centres)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, _, cluster, distance in _nearest(batch, centres):
                yield pa.RecordBatch.from_arrays([batch.column("ids")[row].values, pa.array(cluster.astype(np.int32)),
                                                  pa.array(distance)], ["id", "cluster", "distance"])

    assigned = blocks.mapInArrow(assign, f"id {id_type}, cluster int, distance long").checkpoint()
    # One row for each centroid; the sums of a few clusters add up to the whole.
    inertia = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    found = {r.cluster: r.cluster_inertia for r in inertia.collect()}
    facts = rows.sparkSession.createDataFrame(
        [(c, found[c], sum(found.values()), centres[c].tolist()) for c in sorted(found)],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return (assigned.join(F.broadcast(facts), "cluster")
            .select(F.col("id").alias(vec_id), "cluster", "distance", "cluster_inertia", "inertia", "centroid"))
