"""Approximate nearest neighbours: inverted lists scanned dimension by dimension.

Vectors are dealt into lists by their nearest centroid, and a query looks into the lists of
its closest centroids. Inside a list the vectors are rotated at random, so that any first
``d`` of ``D`` dimensions hold about ``d / D`` of a squared distance. The scan adds up one block
of columns at a time and drops a candidate as soon as a hypothesis test says that its full
distance exceeds the query's tenth best so far. Distances of the survivors are computed
anew from the original vectors in double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.arrow import map_batches, map_groups, saved

#: Vectors that the centroids are fitted on, chosen at random.
TRAINING_ROWS = 20_000
#: Vectors of one list that a task looks at together; larger lists are split.
LIST_ROWS = 20_000
#: Columns added between two tests, and the tests' strictness in standard deviations.
BLOCK, STRICTNESS = 16, 3.0


def usable(vectors: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector is not null or zero, holds finite numbers only, and has the usual length."""
    def finite(x):
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    good = vectors.where(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0))
    usual = good.groupBy(F.size(vector).alias("n")).count().orderBy(F.desc("count"), "n").head()
    return good.where(F.size(vector) == (usual["n"] if usual else 0))


def _matrix(column: pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T


def centroids(sample: np.ndarray, lists: int, rounds: int = 8) -> np.ndarray:
    """K-means centres of a sample; empty clusters keep their old centre."""
    rng = np.random.default_rng(11)
    different = np.unique(sample, axis=0)
    centres = different[rng.permutation(len(different))[:lists]].copy()
    for _ in range(rounds):
        nearest = _distances(sample, centres).argmin(1)
        count = np.bincount(nearest, minlength=len(centres))
        total = np.zeros_like(centres)
        np.add.at(total, nearest, sample)
        centres[count > 0] = total[count > 0] / count[count > 0, None]
    return centres


def scan(turned: np.ndarray, rows: np.ndarray, own: np.ndarray, k: int) -> np.ndarray:
    """Places in the rotated ``rows`` that may be among the ``k`` nearest to a rotated query, in any order.

    ``own`` marks the query's own row.
    """
    size = rows.shape[1]
    live = np.flatnonzero(~own)
    first, live = live[: 4 * k], live[4 * k :]
    full = ((rows[first] - turned) ** 2).sum(1)
    if len(full) < k or not len(live):
        return np.concatenate((first, live))
    limit = np.partition(full, k - 1)[k - 1]
    partial = np.zeros(len(live))
    for at in range(0, size, BLOCK):
        to = min(at + BLOCK, size)
        partial += ((rows[live, at:to] - turned[at:to]) ** 2).sum(1)
        # a share to / size of the distance is seen; its error shrinks with the root of the columns
        bound = limit * to / size * (1 + STRICTNESS / np.sqrt(to)) ** 2 if to < size else limit * (1 + 1e-9)
        stays = partial <= bound
        live, partial = live[stays], partial[stays]
    return np.concatenate((first, live))


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 10, key: str = "vec_id", vector: str = "embedding", probe_share: float = 0.75
) -> DataFrame:
    """(query_id, rank, key, score) of each query's ``k`` nearest rows of ``vectors``, by Euclidean distance.

    ``queries`` are rows of ``vectors`` and never find themselves. Ranks start at 1; ties go to the
    smaller id, and fewer rows than ``k`` are all returned. Vectors that are null, zero, of an unusual
    length, or hold a null or non-finite number take no part. ``probe_share`` of the lists
    are searched, four at least: the default finds over nine tenths of the true neighbours even among
    evenly spread vectors, which have no clusters that fewer lists could use.
    """
    vectors = usable(vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector")), "vector")
    vectors = saved(vectors.where(F.col("id").isNotNull()), "vectors")
    wanted = vectors.join(queries.select(F.col(key).cast("long").alias("id")).distinct(), "id", "left_semi")
    sample = vectors.orderBy(F.rand(5)).limit(TRAINING_ROWS).select("vector").toArrow()
    total = vectors.count()
    schema = "query_id long, rank int, id long, score double"
    if not total:
        return vectors.sparkSession.createDataFrame([], schema).withColumnRenamed("id", key)
    centres = centroids(_matrix(sample["vector"]), int(min(2048, max(1, total**0.5 / 2))))
    probes = min(len(centres), max(4, round(len(centres) * probe_share)))
    turn = np.linalg.qr(np.random.default_rng(3).normal(size=(centres.shape[1],) * 2))[0]

    def dealt(rows: DataFrame, lists: int) -> DataFrame:
        def make():
            def apply(batch):
                far = _distances(_matrix(batch["vector"]), centres)
                into = np.argpartition(far, lists - 1, axis=1)[:, :lists].astype(np.int32)
                taken = batch.select(["id", "vector"]).take(pa.array(np.repeat(np.arange(len(into)), lists)))
                yield pa.RecordBatch.from_arrays([pa.array(into.ravel()), *taken.columns], ["list", "id", "vector"])

            return apply

        return map_batches(rows, make, "list int, id long, vector array<double>")

    listed = saved(dealt(vectors, 1), "vector-lists")
    # a list that holds many rows, such as one vector's copies, is split; queries visit every part
    parts = listed.groupBy("list").agg(F.ceil(F.count("*") / LIST_ROWS).cast("int").alias("parts"))
    rows = listed.join(F.broadcast(parts), "list").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    visits = dealt(wanted, probes).join(F.broadcast(parts), "list")
    visits = visits.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    events = rows.withColumn("query", F.lit(False)).unionByName(visits.withColumn("query", F.lit(True))).drop("parts")

    def make():
        def apply(group):
            asks = group["query"].to_numpy()
            ids, all_rows = group["id"].to_numpy(), _matrix(group["vector"])
            own, rows = ids[~asks], all_rows[~asks]
            turned = rows @ turn
            out = []
            for q, v in zip(ids[asks], all_rows[asks]):
                at = scan(v @ turn, turned, own == q, k)
                score = np.sqrt(((rows[at] - v) ** 2).sum(1))
                best = np.lexsort((own[at], score))[:k]
                out.append((np.full(len(best), q), own[at][best], score[best]))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)], ["query_id", "id", "score"])

        return apply

    found = map_groups(events, ["list", "part"], make, "query_id long, id long, score double", order=["query", "id"])
    best = Window.partitionBy("query_id").orderBy("score", "id")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(key), "score")
    )


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth embedding."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", "embedding")
    return nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0))
