"""Recommendation lists and hit rates against plain versions."""

from recsmith.operators import factors

RATINGS = "user_id string, item_id string, sum_rating double"
NEAR = "item_id string, similar_item_id string, common_words long"


def test_seen_items_are_left_out_of_the_best(spark):
    table = [("user", "u", [1.0, 0.0]), ("user", "v", [0.0, 1.0])] + [("item", f"i{n}", [float(n), -float(n)]) for n in range(6)]
    table = spark.createDataFrame(table, "kind string, id string, features array<double>")
    seen = spark.createDataFrame([("u", "i5"), ("u", "i3"), ("u", "other")], "user_id string, item_id string")
    got = {(r.user_id, r["rank"]): r.item_id for r in factors.top_items_per_user(table, 2, block_size=2, seen=seen).collect()}
    assert got == {("u", 1): "i4", ("u", 2): "i2", ("v", 1): "i0", ("v", 2): "i1"}
