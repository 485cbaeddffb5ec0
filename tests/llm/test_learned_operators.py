"""Held-out accuracy of the toxicity score, recall of the neighbour search, and
the pipeline as a whole."""

import os
import random

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from recsmith.llm import neighbours, toxicity


def test_toxicity_of_unseen_text(spark):
    # invented words; "vile..." and "awful" stand for toxic ones
    r = random.Random(5)
    common = ["".join(r.choices("abcdefgh", k=4)) for _ in range(300)]

    def text(toxic):
        words = r.choices(common, k=r.randint(20, 200))
        for _ in range(3 * toxic):
            words.insert(r.randrange(len(words)), r.choice(["awful!", "Vile" + r.choice(common)]))
        return " ".join(words)

    rows = [(i, text(i % 8 == 0), int(i % 8 == 0)) for i in range(1600)]
    docs = spark.createDataFrame(rows + [(None, None, None), (1601, "", 0)], "doc_id long, text string, toxic int")
    weights = toxicity.train(docs.where("doc_id < 1000"), docs.where("doc_id < 500").select("doc_id", "toxic"))
    scored = docs.where("doc_id >= 1000 or doc_id is null").select("toxic", toxicity.score(F.col("text"), weights).alias("score")).collect()
    assert all(0 <= x.score <= 1 for x in scored)
    right = [(x.score >= 0.7) == bool(x.toxic) for x in scored]
    assert np.mean(right) > 0.97
    assert toxicity.train(docs, docs.where("doc_id < 0").select("doc_id", "toxic")) == {b"": -30.0}


def test_neighbours(spark):
    r = np.random.default_rng(3)
    centres = r.normal(size=(40, 16))
    x = centres[r.integers(0, 40, 3000)] + 0.5 * r.normal(size=(3000, 16))
    x[100:400] = x[100]  # one very frequent vector
    odd = [(3000, None), (3001, [0.0] * 16), (3002, [float("nan")] * 16), (3003, [None] + [1.0] * 15), (3004, [1.0])]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + odd, "vec_id long, embedding array<double>")
    s = neighbours.NeighbourSettings(part=300, rows=500)
    found = neighbours.nearest_neighbours(table, table.where("vec_id % 20 = 0"), s).toPandas()
    unit, hits = x / np.linalg.norm(x, axis=1, keepdims=True), []
    assert set(found["query_id"]) == set(range(0, 3000, 20))
    for query, rows in found.groupby("query_id"):
        rows = rows.sort_values("rank")
        near = unit @ unit[query]
        near[query] = -2
        best = np.lexsort((np.arange(len(x)), -np.round(near, 12)))[:5]
        assert np.allclose(rows["score"], near[rows["vec_id"]]) and len(rows) == 5
        hits.append(len(set(best) & set(rows["vec_id"])) / 5)
        if 100 <= query < 400:
            assert rows["vec_id"].tolist() == best.tolist()
    assert np.mean(hits) >= 0.9
    few = neighbours.nearest_neighbours(table.where("vec_id < 3 or vec_id >= 3000"), table.where("vec_id = 0"), s)
    assert sorted(x.vec_id for x in few.collect()) == [1, 2]


def test_pipeline_keeps_clean_documents(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        kept = stage(spark, docs, root)
        assert kept.schema == docs.schema
    packed = corpus_pipeline.run(spark, root)
    ids = {x.doc_id for x in packed.select("doc_id").distinct().collect()}
    assert 0.5 * docs.count() < len(ids) < docs.count()
