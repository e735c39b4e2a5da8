import numpy as np

from strata.operators import segment as seg
from strata.plans import segment as jobs


def test_fixture_clusters(spark):
    # Made-up locations: two tight groups, one point without lon, one with a comma decimal.
    docs = spark.createDataFrame(
        [("g1", "0", "0"), ("g2", "0", "2"), ("g3", "2", "1"), ("g4", "50", "10"), ("g5", "50", "12"),
         ("g6", "53", "11"), ("g7", "1", None), ("g8", " 1,5", "2")],
        "id string, lat string, lon string",
    )
    got = {r.id: r.cluster for r in seg.cluster_documents(docs, ["lat", "lon"], 2).collect()}
    assert [got[f"g{i}"] for i in range(1, 7)] == [0, 0, 0, 1, 1, 1]
    assert got["g7"] is None and got["g8"] is None
    centres, cost = seg.fit_centres(
        seg.assemble_features(docs, ["lat", "lon"]).where("features is not null"), 2)
    assert np.allclose(centres, [[2 / 3, 1.0], [51.0, 11.0]]) and abs(cost - 12.666667) < 1e-5


def test_segmentation_is_a_fixed_point(spark, sf001):
    out = jobs.location_segmentation(spark, sf001).toPandas().dropna(subset=["cluster"])
    X = out[["lat", "lon"]].to_numpy()
    lab = out.cluster.to_numpy().astype(int)
    assert sorted(set(lab)) == list(range(10))
    C = np.array([X[lab == j].mean(0) for j in range(10)])
    assert (((X[:, None] - C[None]) ** 2).sum(-1).argmin(1) == lab).all()
    assert [tuple(c) for c in C] == sorted(tuple(c) for c in C)


def test_assemble_features_order_and_missing(spark, odd):
    rows = jobs.assemble_features(spark, odd).collect()
    ids = [r.id for r in rows]
    assert len(ids) == len(set(ids))
    assert all(r.features is None or len(r.features) == 2 for r in rows)


def test_many_fields_and_cost_near_the_best(spark):
    rng = np.random.default_rng(5)
    x = np.concatenate([rng.normal(c, 1.0, (60, 30)) for c in rng.uniform(-20, 20, (6, 30))]) + 1e6
    points = spark.createDataFrame([(list(map(float, p)),) for p in x], "features array<double>")
    centres, cost = seg.fit_centres(points, 6)

    def one_run(seed):
        rng = np.random.default_rng(seed)
        c = x[rng.choice(len(x), 6, replace=False)]
        for _ in range(100):
            near = ((x[:, None] - c[None]) ** 2).sum(-1).argmin(1)
            c = np.array([x[near == j].mean(0) if (near == j).any() else c[j] for j in range(6)])
        return ((x[:, None] - c[None]) ** 2).sum(-1).min(1).sum()

    assert cost <= 1.02 * min(map(one_run, range(10))) and len(centres) == 6


def test_steps_end_at_the_limit(spark, monkeypatch):
    steps = []
    monkeypatch.setattr(seg, "_lloyd_step", lambda pts, c, dims: steps.append(len(c)) or {r: [[v + 1 for v in p] for p in q] for r, q in c.items()})
    points = spark.createDataFrame([([float(i)],) for i in range(9)], "features array<double>")
    seg.fit_centres(points, 2, max_iter=3)
    assert steps == [10, 10, 10]
