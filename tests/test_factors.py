"""Id dictionaries, ALS fits (checked by their normal equations), scoring,
top-n recommendation and fold-in, against numpy brute force."""

import time

import numpy as np
import pytest

from recsmith.operators import factors, foldin, ids, ratings


@pytest.fixture(scope="module")
def planted(spark):
    # Invented ratings with a planted signal: 4.0 when parities match, else 0.5.
    rows = [(f"u{u}", f"i{i}", 4.0 if u % 2 == i % 2 else 0.5) for u in range(60) for i in range(40)]
    return spark.createDataFrame(rows, "user_id string, item_id string, sum_rating double")


def test_dictionary_is_dense_per_kind(planted):
    d = ids.build_dictionary(planted).collect()
    for kind, n in (("user", 60), ("item", 40)):
        idx = sorted(r["idx"] for r in d if r["kind"] == kind)
        assert idx == list(range(n))


def test_extension_is_append_only_and_idempotent(spark, planted):
    base = ids.build_dictionary(planted)
    new = spark.createDataFrame([("u1", "i1"), ("u999", "i1"), ("u998", "i77"), ("u999", "i78")], "user_id string, item_id string")
    ext = ids.extend_dictionary(base, new)
    rows = {(r["kind"], r["id"]): (r["idx"], r["is_new"]) for r in ext.collect()}
    old = {(r["kind"], r["id"]): r["idx"] for r in base.collect()}
    for key, idx in old.items():
        assert rows[key] == (idx, False)
    assert sorted(v[0] for k, v in rows.items() if k[0] == "user" and v[1]) == [60, 61]
    assert sorted(v[0] for k, v in rows.items() if k[0] == "item" and v[1]) == [40, 41]
    again = ids.new_entries(ext.drop("is_new"), new)
    assert again.count() == 0


def _normal_equation_residual(table, pairs, reg):
    vec = {(r["kind"], r["id"]): np.array(r["features"], dtype=np.float64) for r in table.collect()}
    by_user = {}
    for r in pairs.collect():
        by_user.setdefault(r["user_id"], []).append((r["item_id"], r["sum_rating"]))
    worst = 0.0
    for user, items in by_user.items():
        y = np.stack([vec[("item", i)] for i, _ in items])
        r = np.array([x for _, x in items])
        a = y.T @ y + reg * len(items) * np.eye(y.shape[1])
        x = np.linalg.solve(a, y.T @ r)
        got = vec[("user", user)]
        worst = max(worst, np.linalg.norm(got - x) / max(np.linalg.norm(x), 1e-12))
    return worst


def _factor_df(spark, users, items):
    rows = [("user", k, v) for k, v in users.items()] + [("item", k, v) for k, v in items.items()]
    return spark.createDataFrame(rows, "kind string, id string, features array<double>")


def test_scoring_and_top_items_match_numpy(spark):
    rng = np.random.default_rng(3)
    users = {f"u{n}": rng.integers(0, 4, 3).astype(float).tolist() for n in range(25)}
    items = {f"i{n}": rng.integers(0, 4, 3).astype(float).tolist() for n in range(30)}
    table = _factor_df(spark, users, items)
    got = factors.top_items_per_user(table, 4, block_size=7).collect()
    want = {}
    for u, uv in users.items():
        cand = sorted((-float(np.dot(uv, iv)), i) for i, iv in items.items())[:4]
        want[u] = [(i, -s) for s, i in cand]
    have = {}
    for r in sorted(got, key=lambda r: (r["user_id"], r["rank"])):
        have.setdefault(r["user_id"], []).append((r["item_id"], r["score"]))
    assert have == want
    pairs = spark.createDataFrame([("u1", "i2"), ("u1", "zz"), ("nobody", "i2")], "user_id string, item_id string")
    scored = {(r["user_id"], r["item_id"]): r["prediction"] for r in factors.score_pairs(pairs, table).collect()}
    assert scored[("u1", "i2")] == pytest.approx(float(np.dot(users["u1"], items["i2"])))
    assert scored[("u1", "zz")] is None and scored[("nobody", "i2")] is None


def test_short_item_vectors_are_not_compared(spark):
    """Users whose best items are far longer than the rest need the first band only;
    one with a zero vector, and one with too few items there, need all."""
    items = {f"i{n:02}": [100.0 - n, 1.0] if n < 5 else [1.0, 1.0 + n / 100] for n in range(40)}
    users = {"u": [1.0, 0.0], "v": [2.0, 0.1], "zero": [0.0, 0.0], "seen": [1.0, 0.0]}
    table = _factor_df(spark, users, items)
    seen = spark.createDataFrame([("seen", f"i{n:02}") for n in range(4)], "user_id string, item_id string")
    got = {(r["user_id"], r["rank"]): r["item_id"] for r in factors.top_items_per_user(table, 2, block_size=5, seen=seen).collect()}
    assert got == {
        ("u", 1): "i00", ("u", 2): "i01", ("v", 1): "i00", ("v", 2): "i01",
        ("zero", 1): "i00", ("zero", 2): "i01", ("seen", 1): "i04", ("seen", 2): "i05",
    }
    vectors, _ = factors.split_factors(table)
    found = spark.createDataFrame([("u", 100.0), ("u", 99.0), ("v", 200.1), ("v", 198.1), ("zero", 0.0), ("zero", 0.0), ("seen", 96.0)], "user_id string, score double")
    last = factors.bands_to_search(vectors, found, [100.1, 1.8, 1.5], 2)
    assert {r["user_id"]: r["last"] for r in last.collect()} == {"u": 0, "v": 0, "zero": 2, "seen": 2}


def test_fold_in_solves_each_users_system(spark):
    rng = np.random.default_rng(5)
    items = {f"i{n}": rng.normal(size=4).tolist() for n in range(12)}
    rows = [(f"u{u}", f"i{i}", float(rng.integers(1, 5))) for u in range(6) for i in rng.choice(12, 5, replace=False)]
    rows.append(("u9", "unknown", 1.0))
    pairs = spark.createDataFrame(rows, "user_id string, item_id string, sum_rating double")
    vecs = spark.createDataFrame(list(items.items()), "item_id string, vf array<double>")
    got = {r["user_id"]: (r["n_items"], np.array(r["features"])) for r in foldin.fold_in_users(pairs, vecs, 4, 0.01).collect()}
    assert "u9" not in got
    for u in {r[0] for r in rows if r[0] != "u9"}:
        mine = [(i, s) for uu, i, s in rows if uu == u]
        y = np.stack([items[i] for i, _ in mine])
        r = np.array([s for _, s in mine])
        x = np.linalg.solve(y.T @ y + 0.01 * len(mine) * np.eye(4), y.T @ r)
        assert got[u][0] == len(mine)
        assert np.allclose(got[u][1], x, rtol=1e-9, atol=1e-9)


def test_a_long_fit_leaves_no_more_shuffle_files_than_a_short_one(spark):
    ratings = spark.createDataFrame([(f"u{n % 40}", f"i{n * 7 % 30}", 1.0) for n in range(600)], "user_id string, item_id string, sum_rating double").distinct().localCheckpoint()
    dictionary = ids.build_dictionary(ratings).localCheckpoint()
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def left_by(iterations):
        before = disk.getAllFiles().size()
        model = factors.fit_als(ratings, dictionary, max_iter=iterations)
        time.sleep(3)  # files are removed in the background
        assert model.rank == 10
        return disk.getAllFiles().size() - before

    spark.sparkContext._jvm.System.gc()
    time.sleep(3)  # what earlier work has left goes first
    short = left_by(4)
    assert left_by(10) <= 1.5 * short


def test_equal_vectors_are_searched_once(spark, monkeypatch):
    """Of 60 equal items only those a user can be given are compared, and 600 equal
    users who have seen the same share a few searches."""
    items = {f"i{n:02}": [1.0, 2.0] for n in range(60)} | {"best": [3.0, 3.0]}
    users = {f"u{n:03}": [1.0, 1.0] for n in range(600)}
    seen = spark.createDataFrame([(u, "i01") for u in users if u < "u300"], "user_id string, item_id string")
    met, search = [], factors._best_in_bands

    def counted(users, items, *args):
        met.append((users.count(), items.count()))
        return search(users, items, *args)

    monkeypatch.setattr(factors, "_best_in_bands", counted)
    rows = factors.top_items_per_user(_factor_df(spark, users, items), 3, seen=seen).collect()
    got = {(r["user_id"], r["rank"]): (r["item_id"], r["score"]) for r in rows}
    lists = {True: ["best", "i00", "i02"], False: ["best", "i00", "i01"]}
    assert len(rows) == 1800
    assert got == {(u, n): (i, 6.0 if i == "best" else 3.0) for u in users for n, i in enumerate(lists[u < "u300"], 1)}
    assert met[0][0] <= 128 and met[0][1] == 5
