"""Near-duplicate vectors by counting collisions of one-dimensional projections.

Vectors are projected on many random directions.  Two vectors collide in a
direction when one lies in a window centred on the other, which is tested for
every pair that meets.  Pairs that collide often enough are compared exactly; the count that suffices follows from the
recall asked for, since for a given distance the number of collisions is
binomial.  The first direction also deals vectors into slabs, so that only
vectors near each other along it meet, in chunks of bounded size.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import written
from strata.llm.components import components, stars
from strata.sources.tables import read_table


def required_count(directions: int, window: float, recall: float) -> int:
    """Most collisions that a pair at the threshold reaches with probability ``recall``; ``window`` in standard deviations."""
    p = math.erf(window / math.sqrt(2))
    missed = 0.0
    for k in range(directions + 1):
        missed += math.comb(directions, k) * p**k * (1 - p) ** (directions - k)
        if missed > 1 - recall:
            return k
    return directions


def near_vectors(
    vectors: DataFrame, min_cosine: float = 0.93, directions: int = 48, window: float = 1.6, recall: float = 0.998, chunk: int = 2048, seed: int = 7
) -> DataFrame:
    """``(vec_id, n_links, component_id)`` for every row of ``vectors(vec_id, embedding, label)``.

    Vectors of one label link when their cosine is at least ``min_cosine``.  Rows
    with a null id or label, or a vector that is null, zero or holds null or
    non-finite components, link with nothing.  Equal vectors are compared once;
    links among them are counted, not listed.  Vectors of other lengths never meet.
    """
    squares = F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double"))
    sound = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (squares > 0) & (squares < float("inf"))
    rows = written(
        vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", "embedding", F.coalesce(sound, F.lit(False)).alias("sound")), "vectors"
    )
    valid = rows.where("sound")
    distinct = valid.groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"))

    spread = math.sqrt(2 - 2 * min_cosine)  # distance of unit vectors at the threshold; projections of it have this deviation
    count = required_count(directions, window, recall)
    step = window * spread / 40  # of the one-byte scale on which projections are compared

    def project(batches):
        for batch in batches:
            out = [[], []]
            for x in batch["embedding"].to_pylist():
                x = np.asarray(x, np.float64)
                planes = np.random.default_rng([seed, len(x)]).standard_normal((directions, len(x)))
                along = planes @ (x / np.linalg.norm(x))
                out[0].append(math.floor(along[0] / (4 * spread)))
                out[1].append((np.floor(along / step).astype(np.int64) & 255).astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out[0], pa.int32()), pa.array(out[1], pa.binary())], [*batch.schema.names, "slab", "codes"])

    schema = "label {}, embedding array<float>, id long, copies long, slab int, codes binary".format(vectors.schema["label"].dataType.simpleString())
    placed = written(
        distinct.select("label", F.col("embedding").cast("array<float>").alias("embedding"), "id", "copies").mapInArrow(project, schema), "projected"
    )
    sizes = placed.groupBy("label", "slab").agg(F.ceil(F.count(F.lit(1)) / chunk).cast("int").alias("chunks"))
    beyond = sizes.select("label", (F.col("slab") - 1).alias("slab"), F.col("chunks").alias("next_chunks"))
    before = sizes.select("label", (F.col("slab") + 1).alias("slab"), F.col("chunks").alias("last_chunks"))
    around = sizes.join(beyond, ["label", "slab"], "left").join(before, ["label", "slab"], "left").na.fill(0)
    own = F.pmod(F.xxhash64("id"), F.col("chunks")).cast("int")
    numbers = lambda n: F.when(F.col(n) > 0, F.sequence(F.lit(0), F.col(n) - 1)).otherwise(F.array().cast("array<int>"))
    meeting = lambda slab, a, next_slab, b: F.struct(slab.alias("slab"), a.alias("a"), next_slab.alias("next_slab"), b.alias("b"))
    s, c = F.col("slab"), F.col("own")
    meetings = F.concat(
        F.transform(numbers("chunks"), lambda k: meeting(s, F.least(c, k), s, F.greatest(c, k))),
        F.transform(numbers("next_chunks"), lambda k: meeting(s, c, s + 1, k)),
        F.transform(numbers("last_chunks"), lambda k: meeting(s - 1, k, s, c)),
    )
    met = placed.join(around, ["label", "slab"]).withColumn("own", own).withColumn("m", F.explode(meetings)).withColumn(
        "left", (F.col("slab") == F.col("m.slab")) & (F.col("own") == F.col("m.a"))
    ).select("label", "m.slab", "m.a", "m.next_slab", "m.b", "left", "id", "copies", "embedding", "codes")

    def compare(table: pa.Table) -> pa.Table:
        one = table["a"][0] == table["b"][0] and table["slab"][0] == table["next_slab"][0]
        ids, copies, left = table["id"].to_numpy(), table["copies"].to_numpy(), table["left"].to_numpy()
        vecs, codes, lengths = table["embedding"].to_pylist(), table["codes"].to_pylist(), np.array([len(x) for x in table["embedding"].to_pylist()])
        found = [(np.zeros(0, np.int64),) * 2]
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            x = np.array([vecs[i] for i in rows], np.float64)
            x /= np.linalg.norm(x, axis=1, keepdims=True)
            code = np.frombuffer(b"".join(codes[i] for i in rows), np.uint8).reshape(len(rows), directions).T
            a, b = (np.arange(len(rows)),) * 2 if one else (np.flatnonzero(left[rows]), np.flatnonzero(~left[rows]))
            hits = np.zeros((len(a), len(b)), np.uint8)
            for line in code:
                hits += (line[a][:, None] - line[b][None, :] + np.uint8(41)) <= 82  # within 41 steps either way
            i, j = np.nonzero(hits >= count)
            i, j = a[i], b[j]
            i, j = (i[i < j], j[i < j]) if one else (i, j)
            near = np.concatenate([np.einsum("ij,ij->i", x[i[k : k + 65536]], x[j[k : k + 65536]]) for k in range(0, len(i), 65536)] or [np.zeros(0)]) >= min_cosine
            found.append((rows[i[near]], rows[j[near]]))
        i, j = (np.concatenate(x) for x in zip(*found))
        links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
        linked = np.flatnonzero(links)
        high, low = stars(ids[i], ids[j])
        n = np.concatenate([links[linked].astype(np.int64), np.zeros(len(high), np.int64)])
        return pa.table({"id": np.concatenate([ids[linked], high]), "n": n, "other": np.concatenate([ids[linked], low])})

    links = written(met.groupBy("label", "slab", "a", "next_slab", "b").applyInArrow(compare, "id long, n long, other long"), "vector_links")
    groups = components(links.where("id <> other").select(F.col("id").alias("a"), F.col("other").alias("b")))
    described = (
        distinct.select("label", "embedding", "id", "copies")
        .join(links.groupBy("id").agg(F.sum("n").alias("n")), "id", "left")
        .join(groups, "id", "left")
        .select("label", "embedding", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
    )
    alone = rows.where("not sound").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return valid.join(described, ["label", "embedding"]).select("vec_id", "n_links", "component_id").unionByName(alone)


def vector_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and groups of near-duplicate vectors; the smallest id of each group is kept."""
    groups = near_vectors(read_table(spark, sf_dir, "embeddings"))
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))
