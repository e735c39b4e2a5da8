import pytest

from strata.operators import ratings as rt
from strata.operators import similarity as sim
from strata.plans import recommend
from strata.plans import sql as reference_sql
from tests.helpers import bag, duckdb_rows

# Invented transactions and ratings of four customers.
BASKETS = [("u1", "a b"), ("u1", "a c"), ("u1", "a a b"), ("u2", "a b"), ("u2", "b c"),
           ("u3", "a"), ("u3", "c"), ("u3", "c"), ("u3", "b c d"), ("u4", "a")]
RATINGS = [("u1", "a", 5), ("u1", "b", 4), ("u1", "c", 3), ("u2", "a", 3), ("u2", "b", 5), ("u2", "c", 4),
           ("u3", "a", 2), ("u3", "b", 2), ("u3", "c", 5), ("u3", "d", 5), ("u4", "a", 5)]
MODEL = [("a", "b", 3, 0.5, 0.115385, 0.943119, 0.75), ("a", "c", 3, -0.981981, -0.226611, 0.848838, 0.75),
         ("a", "d", 1, None, None, 1.0, 0.25), ("b", "c", 3, -0.654654, -0.151074, 0.885438, 1.0),
         ("b", "d", 1, None, None, 1.0, 0.333333), ("c", "d", 1, None, None, 1.0, 0.333333)]


@pytest.fixture(scope="module")
def ratings(spark):
    return spark.createDataFrame(RATINGS, "user string, item string, rating int")


@pytest.mark.parametrize("chunk", [1, 2, 2000])
def test_similarity_fixture(ratings, chunk):
    got = sim.similarity_model(sim.pair_statistics(ratings, chunk)).collect()
    assert bag(got) == bag(MODEL)


def test_pairs_are_made_after_the_shuffle(ratings):
    """Lists of items travel, not every pair with its sums."""
    stats = sim._encoded_statistics(ratings, sim.item_dictionary(ratings), 2000)
    after_pairing, *before = stats._jdf.queryExecution().executedPlan().toString().split("MapInArrow")
    assert before and not any(step in after_pairing for step in ("Exchange", "Aggregate", "Sort"))


def test_corated_pairs_count(ratings):
    assert sim.corated_pairs(ratings, chunk=1).count() == 3 + 3 + 6


def test_recommend_modes(ratings):
    model = sim.similarity_model(sim.pair_statistics(ratings))
    top = {r.item: r.neighbour for r in sim.recommend(model, 1).collect()}
    assert top == {"a": "b", "b": "a", "c": "b"}
    lit = {r.item: r.neighbour for r in sim.recommend(model, 1, symmetric=False, ascending=True).collect()}
    assert lit == {"a": "c", "b": "c"}
    one = sim.recommend_for_item(ratings, "c", 2).collect()
    assert [(r.rank, r.neighbour) for r in one] == [(1, "b"), (2, "a")]


def test_implicit_ratings_zero(spark):
    rows = [(f"t{i}", "u1", "x" if i == 0 else "y", None) for i in range(20)] + [("t99", "u2", "x", None)]
    b = spark.createDataFrame(rows, "txn_id string, user string, line string, created timestamp")
    got = {(r.user, r.item): r.rating for r in rt.implicit_ratings(rt.user_item_preference(rt.transactions(b))).collect()}
    assert got[("u1", "x")] == 0 and got[("u2", "x")] == 5


def test_baskets_fixture(spark):
    b = spark.createDataFrame([(f"t{i}", u, l, None) for i, (u, l) in enumerate(BASKETS)],
                              "txn_id string, user string, line string, created timestamp")
    sup = {(r.user, r.item): r.support for r in rt.user_item_support(rt.transactions(b)).collect()}
    assert sup[("u1", "a")] == 3 and sup[("u1", "b")] == 2 and sup[("u3", "c")] == 3


@pytest.mark.parametrize("name", ["item_similarity_build", "implicit_rating_build"])
def test_against_reference_sql(spark, sf001, name):
    assert bag(getattr(recommend, name)(spark, sf001).collect()) == bag(duckdb_rows(sf001, reference_sql.load(name)))


def test_laws(spark, sf001):
    model = recommend.item_similarity_build(spark, sf001).collect()
    assert all(r.corr is None or abs(r.corr) <= 1 + 1e-9 for r in model)
    assert all(0 < r.jaccard <= 1 for r in model)
    ratings = recommend.implicit_rating_build(spark, sf001).collect()
    best = {}
    for r in ratings:
        best[r.item] = max(best.get(r.item, 0), r.rating)
    assert set(best.values()) == {5}


def test_cleaning_on_odd_rows(spark, odd):
    cleaned = recommend.clean_ratings(spark, odd).collect()
    keys = [(r.user, r.item) for r in cleaned]
    assert len(keys) == len(set(keys)) and all(0 <= r.rating <= 5 for r in cleaned)
    lines = recommend.clean_baskets(spark, odd).collect()
    assert all(r.user is not None and r.quantity >= 1 and r.item.strip() == r.item and r.item for r in lines)


def test_heavy_rater_is_paired_in_blocks(spark):
    from strata.operators import similarity as sim

    rows = [("heavy", f"i{n:02d}", n % 6) for n in range(40)] + [("other", f"i{n:02d}", 5 - n % 6) for n in range(3)]
    ratings = spark.createDataFrame(rows, "user string, item string, rating int")
    want = sorted((u, a, b, x, y) for u, a, x in rows for v, b, y in rows if u == v and a < b)
    for chunk in (7, 2000):
        assert sorted(tuple(r) for r in sim.corated_pairs(ratings, chunk).collect()) == want


def test_bought_together(spark):
    rows = [("t1", "a"), ("t1", "b"), ("t2", "a"), ("t2", "b"), ("t3", "a"), ("t4", "c")]
    got = sim.bought_together(spark.createDataFrame(rows, "txn_id string, item string"), chunk=1).collect()
    assert bag(got) == bag([("a", "b", 2, 0.5, 2 / 3, 1.0, 4 / 3)])


def test_ratings_from_named_fields(spark):
    rows = [("d1", "u", "/a /b"), ("d1", "u", "/a /b"), ("d2", "u", "/a"), ("d3", "", "/a"), ("d4", None, "/a"), ("d5", "v", "/b")]
    docs = spark.createDataFrame(rows, "id string, who string, what string")
    txns = rt.document_transactions(docs, "id", "who", "what")
    got = {(r.user, r.item): r.rating for r in rt.implicit_ratings(rt.user_item_preference(txns)).collect()}
    assert got == {("u", "/a"): 5, ("u", "/b"): 3, ("v", "/b"): 5}


def test_latest_rating_wins(spark):
    rows = [("u", "i", 1, "2026-01-01"), ("u", "i", 4, "2026-01-02"), ("u", "i", 3, "2026-01-02"), ("u", "i", 9, "2026-01-03"), ("u", "i", None, "2026-01-04")]
    ratings = spark.createDataFrame(rows, "user string, item string, rating int, t string").selectExpr("user", "item", "rating", "timestamp(t) rated_at")
    good, bad = rt.validate_ratings(ratings)
    assert [(r.user, r.item, r.rating) for r in good.collect()] == [("u", "i", 4)] and bad.count() == 2


def test_user_recommendations_match_brute_force(spark, odd):
    import collections

    ratings = recommend._kept_ratings(spark, odd)
    model = sim.similarity_model(sim.pair_statistics(ratings)).collect()
    near = collections.defaultdict(list)
    for r in model:
        if r.corr is not None and r.cosine is not None:
            near[r.item1].append((-round(r.cosine, 9), r.item2))
            near[r.item2].append((-round(r.cosine, 9), r.item1))
    rated = collections.defaultdict(dict)
    for r in ratings.collect():
        rated[r.user][r.item] = r.rating
    want = []
    for user, own in rated.items():
        scores = collections.Counter()
        for i, stars in own.items():
            for s, j in sorted(near[i])[:10]:
                scores[j] += stars * -s
        best = sorted((-round(s, 9), j) for j, s in scores.items() if j not in own and round(s, 9) > 0)[:10]
        want += [(user, n, j, -s) for n, (s, j) in enumerate(best, 1)]
    assert bag(recommend.user_recommendations(spark, odd).collect()) == bag(want)


def test_a_large_basket_is_listed_once_a_part(spark):
    ratings = spark.range(1_000).selectExpr("'u' as user", "concat('i', lpad(id, 4, '0')) as item", "cast(id % 5 as int) as rating")
    lists = sim._company(ratings, sim.item_dictionary(ratings), 300, 8)
    assert lists.selectExpr("sum(size(others) + size(own))").first()[0] <= 8 * 1_000 + 4 * 1_000
    assert sim.pair_statistics(ratings, chunk=300).count() == 1_000 * 999 // 2


def test_more_shuffle_partitions_ship_no_more_lists(spark, monkeypatch):
    ratings = spark.range(1_000).selectExpr("'u' as user", "concat('i', lpad(id, 4, '0')) as item", "cast(id % 5 as int) as rating")
    made, company, dictionary = [], sim._company, sim.item_dictionary(ratings)
    monkeypatch.setattr(sim, "_company", lambda *args: made.append(company(*args)) or made[-1])
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for partitions in (100, 400):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            sim._encoded_statistics(ratings, dictionary, 2000)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    few, many = (lists.selectExpr("sum(size(others))").first()[0] for lists in made)
    assert few == many


def test_few_pairs_are_ranked(spark):
    """All that can be among the best stay, ties included, and rows without score where there are few others."""
    pairs = spark.range(6_000).selectExpr("id % 2 as item", "id as other", "cast(id * 7919 % 1000 as double) as score")
    few = spark.createDataFrame([(2, n, None if n else 0.5) for n in range(4)], "item bigint, other bigint, score double")
    kept = sim._contenders(pairs.unionByName(few), "item", "other", "score", 10).collect()
    for item in (0, 1):
        rows = sorted(((-float(n * 7919 % 1000), n) for n in range(item, 6_000, 2)))
        assert sorted((-r.score, r.other) for r in kept if r.item == item)[:10] == rows[:10]
    assert len([r for r in kept if r.item == 2]) == 4 and len(kept) < 600


def test_popular_items_are_summed_in_steps(spark):
    rows = [(f"u{u}", f"i{i}", (u * i) % 6) for u in range(30) for i in range(5)]
    got = sim.pair_statistics(spark.createDataFrame(rows, "user string, item string, rating int"), chunk=2).collect()
    stars = lambda i: [(u * i) % 6 for u in range(30)]
    want = [(f"i{a}", f"i{b}", 30, sum(x * y for x, y in zip(stars(a), stars(b))), sum(stars(a)), sum(stars(b)),
             sum(x * x for x in stars(a)), sum(y * y for y in stars(b)), 30, 30) for a in range(5) for b in range(a + 1, 5)]
    assert bag(got) == bag(want)


def test_only_contenders_are_ranked_for_users(spark, ratings, monkeypatch):
    seen, contenders = [], sim._contenders
    monkeypatch.setattr(sim, "_contenders", lambda *args: seen.append(args[-1]) or contenders(*args))
    model = sim.similarity_model(sim.pair_statistics(ratings))
    got = sim.recommend_for_users(ratings, model, near=3).collect()
    assert [(r.user, r.rank, r.item) for r in got] == [("u4", 1, "b"), ("u4", 2, "c")] and seen == [3]


def test_pairs_are_not_shuffled_for_names(spark, ratings):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        plan = sim.pair_statistics(ratings)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" not in plan.split("MapInArrow")[0]
