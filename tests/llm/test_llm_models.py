"""Near-duplicates, vector search and the two classifiers on small made-up rows and held-out labels."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from farebox.llm import near_documents, near_vectors, quality, toxicity, vector_search
from farebox.sources.tables import read_table


def _text(draw, words=120):
    return " ".join("".join(draw.choices("aeioubdgklmnprst", k=6)) for _ in range(words))


def test_near_documents_by_hand(spark):
    draw = random.Random(5)
    base, other = _text(draw), _text(draw)
    edited = base.split()
    edited[60] = "changed"
    moved = " ".join(base.split()[60:] + base.split()[:60])
    rows = [(10, base), (11, base.upper() + "!"), (12, " ".join(edited)), (13, other), (14, other + " " + _text(draw)), (15, moved),
            (1, None), (2, None), (3, ""), (4, ""), (5, "two words"), (6, "Two, words"), (7, "?!"), (8, "word " * 500), (9, "word " * 480),
            (13, other)]
    rows += [(100 + i, " ".join([*edited[:20], f"copy{i}", *edited[21:]])) for i in range(60)]
    df = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, class_id int")
    got = {r["doc_id"]: r["class_id"] for r in near_documents.document_classes(df).collect()}
    assert got == {10: 10, 11: 10, 12: 10, 13: 13, 14: 14, 15: 15, 1: 1, 2: 2, 3: 3, 4: 3, 5: 5, 6: 5, 7: 7, 8: 8, 9: 8,
                   **{100 + i: 10 for i in range(60)}}
    kept = near_documents.distinct_documents(df).collect()
    assert sorted(r["doc_id"] for r in kept) == [1, 2, 3, 5, 7, 8, 10, 13, 14, 15]
    assert near_documents.document_classes(df.limit(0)).count() == 0


def test_different_texts_that_share_an_id_stay(spark):
    draw = random.Random(15)
    one, two, three = (_text(draw) for _ in range(3))
    rows = [(4, one), (4, two), (4, two), (2, one + " end"), (9, three), (9, None), (9, None), (None, one)]
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, class_id string")
    kept = near_documents.distinct_documents(df)
    assert kept.columns == df.columns
    assert sorted(map(str, kept.select("doc_id", "text").collect())) == sorted(
        map(str, df.select("doc_id", "text").where(~F.col("doc_id").eqNullSafe(4) | (F.col("text") == two)).distinct().collect()))
    classes = near_documents.document_classes(df).collect()
    assert sorted(map(tuple, classes)) == [(2, 2), (4, 2), (4, 4), (4, 4), (9, 9), (9, 9), (9, 9)]


@pytest.mark.parametrize("block", [near_documents.BLOCK_SHINGLES, 3000])
def test_edited_copies_meet_their_original(spark, monkeypatch, block):
    monkeypatch.setattr(near_documents, "BLOCK_SHINGLES", block)
    draw = random.Random(9)
    original = _text(draw, 200).split()
    rows = [(30, " ".join(original)), (500, _text(draw, 200))]
    for i in [*range(30), *range(31, 61)]:  # each 0.82 to the original, but not similar to each other
        copy = list(original)
        for place in draw.sample(range(5, 195, 6), 4):
            copy[place] = f"edit{i}at{place}"
        rows.append((i, " ".join(copy)))
    got = near_documents.document_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["class_id"] for r in got} == {**dict.fromkeys(range(61), 0), 500: 500}


def test_aligned_similarity_counts_shared_shingles():
    draw = random.Random(6)
    words = _text(draw, 200).split()
    for at, size in [(0, 1), (50, 10), (100, 30), (199, 1)]:
        cut = words[:at] + words[at + size:]
        one, other = ({tuple(w[k:k + 5]) for k in range(len(w) - 4)} for w in (words, cut))
        shared = near_documents.aligned_similarity(*(near_documents.shingles(near_documents.word_hashes(" ".join(w))) for w in (words, cut)), 0.5)
        assert shared == pytest.approx(len(one & other) / len(one | other))


def _vectors(seed=7):
    random_ = np.random.default_rng(seed)
    centres = random_.standard_normal((400, 16))
    rows = [(i, c.tolist(), i % 3) for i, c in enumerate(centres)]
    rows += [(1000 + i, (centres[5] + 0.05 * random_.standard_normal(16)).tolist(), 2) for i in range(150)]
    rows += [(2000 + i, (centres[i] + 0.1 * random_.standard_normal(16)).tolist(), i % 3) for i in range(80)]
    odd = [(3000, None, 1), (3001, [0.0] * 16, 1), (3002, [float("nan")] + [1.0] * 15, 1), (3003, [None] + [1.0] * 15, 1),
           (3004, centres[0].tolist(), None), (3005, [1.0, 2.0], 1), (3006, [], 1), rows[0]]
    return rows, odd


def test_linked_vectors_equal_all_comparisons(spark, tmp_path):
    rows, odd = _vectors()
    df = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>, label int")
    df.write.parquet(str(tmp_path / "embeddings.parquet"))
    got = {r["vec_id"]: r for r in near_vectors.near_duplicate_vectors(spark, str(tmp_path)).collect()}
    x = np.array([r[1] for r in rows])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    linked = (x @ x.T >= near_vectors.COSINE) & (labels[:, None] == labels) & ~np.eye(len(x), dtype=bool)
    component = ids.copy()
    for _ in range(20):
        component = np.array([min([component[i], *component[linked[i]]]) for i in range(len(x))])
    assert {i: got[i]["n_links"] for i in ids} == dict(zip(ids, linked.sum(1)))
    assert {i: got[i]["component_id"] for i in ids} == dict(zip(ids, component))
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in range(3000, 3007))


def test_pairs_among_vectors_that_share_a_direction(spark):
    draw = np.random.default_rng(12)
    x = draw.standard_normal((3000, 48)) / np.sqrt(48)
    x[:, 0] += 2  # cosines are about 0.8 on average
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    aside = draw.standard_normal((300, 48))
    aside -= (aside * x[:300]).sum(1, keepdims=True) * x[:300]
    pairs = 0.94 * x[:300] + np.sqrt(1 - 0.94 ** 2) * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    x = np.vstack([x, pairs])
    linked = (x @ x.T >= near_vectors.COSINE) & ~np.eye(len(x), dtype=bool)
    df = spark.createDataFrame([(i, v, 1) for i, v in enumerate(x.tolist())], "vec_id long, embedding array<double>, label int")
    got = {r["vec_id"]: r["n_links"] for r in near_vectors.link_vectors(df.selectExpr("*", "0 AS id", "0 AS grp")).collect()}
    assert sum(got.values()) >= 0.999 * linked.sum() and linked.sum() >= 600


def test_very_many_equal_vectors(spark):
    df = spark.range(60_000).selectExpr("id AS vec_id", "if(id = 7, array(1D, 0.1D), array(1D, 0D)) AS embedding", "1 AS label")
    got = near_vectors.link_vectors(df).groupBy("n_links", "component_id").count().collect()
    assert [tuple(r) for r in got] == [(59_999, 0, 60_000)]
    assert near_vectors.link_vectors(df.limit(0)).count() == 0


def test_vector_search_recall(spark):
    rows, odd = _vectors()
    df = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>, label int")
    got = vector_search.nearest_vectors(df, df.where("vec_id % 10 = 0")).collect()
    usable = [*rows, odd[4]]
    x = np.array([r[1] for r in usable])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    ids, hits, asked = np.array([r[0] for r in usable]), 0, 0
    for i in np.flatnonzero(ids % 10 == 0):
        near = x @ x[i]
        near[i] = -2
        true = set(ids[np.lexsort((ids, -near))[:5]])
        own = sorted((r for r in got if r["query_id"] == ids[i]), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == [1, 2, 3, 4, 5]
        assert all(abs(near[list(ids).index(r["vec_id"])] - r["score"]) < 1e-12 for r in own)
        hits, asked = hits + len(true & {r["vec_id"] for r in own}), asked + 5
    assert hits / asked >= 0.9
    few = df.where("vec_id in (1, 2, 3001)")
    assert vector_search.nearest_vectors(few, few).count() == 2
    assert vector_search.nearest_vectors(df.limit(0), df.limit(0)).count() == 0


def test_each_vector_finds_five_of_its_own_length(spark):
    draw = np.random.default_rng(3)
    tight = [(i, [1.0, *(0.01 * draw.standard_normal(7)).tolist()]) for i in range(2000)]
    stray = [(5000 + i, (-np.eye(8)[i]).tolist()) for i in range(3)]  # alone in their lists
    short = [(6000 + i, draw.standard_normal(3).tolist()) for i in range(7)]
    df = spark.createDataFrame([*tight, *stray, *short], "vec_id long, embedding array<double>")
    got = vector_search.nearest_vectors(df, df.where("vec_id >= 5000")).toPandas()
    assert got.groupby("query_id").size().to_dict() == {i: 5 for i, _ in [*stray, *short]}
    assert (got[got.query_id >= 6000].vec_id >= 6000).all() and (got[got.query_id < 6000].vec_id < 6000).all()


@pytest.mark.parametrize("width", [8, 48])
def test_a_scan_returns_only_candidates_for_the_nearest(width, monkeypatch):
    draw = np.random.default_rng(5)
    rows = draw.standard_normal((3000, width))
    rows[2000:2100] = rows[:100]  # equal vectors are ties, and all of them stay
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    near = rows[:100] @ rows.T
    sixth = np.sort(near, axis=1)[:, -6]
    found = []
    for share in (vector_search.MANY_LEFT, 0, 1):  # as set, all pairs at once, and one by one
        monkeypatch.setattr(vector_search, "MANY_LEFT", share)
        q, r, score = vector_search.adaptive_scan(rows[:100], rows, 6)
        assert np.allclose(score, near[q, r], atol=1e-12)
        found.append(set(zip(q.tolist(), r.tolist())))
    assert found[0] == found[1] == found[2]
    assert {(i, j) for i in range(100) for j in (i, i + 2000)} <= found[0]
    assert np.bincount(q, minlength=100).min() >= 6 and len(q) < 100 * 24
    assert sum((i, j) in found[0] for i, j in zip(*np.nonzero(near >= sixth[:, None]))) >= 0.9 * 600


def test_maximal_passages():
    # Two words close together join, a far one stands alone.
    assert toxicity.maximal_passages([3, 5, 60], [2.0, 2.0, 2.0], 0.25) == [(3, 6, 3.75), (60, 61, 2.0)]
    assert toxicity.maximal_passages([0, 9, 10], [1.0, 1.0, 5.0], 0.25) == [(0, 1, 1.0), (9, 11, 6.0)]


def test_toxicity_finds_planted_passages(spark):
    draw = random.Random(8)  # "grumph" and "snarkel" stand for insults
    rows = [(i, _text(draw, 80) + (" Grumph, you snarkel! " if i % 5 == 0 else " ") + _text(draw, 40), int(i % 5 == 0)) for i in range(400)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(df.select("doc_id", "text"), df.where("doc_id < 300").select("doc_id", "toxic"))
    odd = spark.createDataFrame([(900, None, None), (901, "", None)], "doc_id long, text string, toxic int")
    scored = toxicity.score_toxicity(df.where("doc_id >= 300").union(odd), model, keep_text=True).collect()
    for row in scored:
        assert (row["toxicity"] >= toxicity.THRESHOLD) == (row["toxic"] == 1)
        for passage in row["passages"]:
            assert row["text"][passage["start"]:passage["stop"]] == "Grumph, you snarkel"
    assert toxicity.fit_toxicity(df.limit(0), df.select("doc_id", "toxic")).weights == {}


def test_clean_texts_pass_whatever_the_share_of_toxic_labels(spark):
    # "wyzzif" and "quovvy" stand for insults; no other word begins like them.
    draw = random.Random(10)
    rows = [(i, _text(draw, 80) + (" Wyzzif, you quovvy! " if i % 4 else " ") + _text(draw, 40), int(i % 4 > 0)) for i in range(200)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    documents, labels = df.select("doc_id", "text"), df.select("doc_id", "toxic")
    for known in (labels, labels.where("doc_id % 4 < 2")):
        scored = toxicity.score_toxicity(df, toxicity.fit_toxicity(documents, known)).collect()
        assert all((r["toxicity"] >= toxicity.THRESHOLD) == (r["toxic"] == 1) for r in scored)
    for known in (labels.limit(0), labels.where("toxic = 1")):
        scored = toxicity.score_toxicity(df, toxicity.fit_toxicity(documents, known))
        assert scored.where(F.col("toxicity") >= toxicity.THRESHOLD).isEmpty()


def test_quality_on_held_out_labels(spark, sf001):
    documents, labels = read_table(spark, sf001, "documents"), read_table(spark, sf001, "labels")
    model = quality.fit_quality(documents, labels.where("doc_id % 3 <> 0"))
    held = quality.score_quality(documents, model).join(labels.withColumnRenamed("quality", "good"), "doc_id").where("doc_id % 3 = 0").toPandas()
    kept = held["quality"] >= quality.KEEP_FROM
    assert kept[held.good == 1].mean() > 0.97 and kept[held.good == 0].mean() < 0.35
    odd = spark.createDataFrame([(1, None, None), (2, "", "en")], "doc_id long, text string, lang string")
    assert [r["quality"] for r in quality.score_quality(odd, model).collect()] == [0.0, 0.0]
    assert quality.fit_quality(documents, labels.limit(0)) is None
    assert {r["quality"] for r in quality.score_quality(documents.where("text <> ''"), None).select("quality").distinct().collect()} == {0.5}


def test_pipeline_stages_keep_the_columns_of_documents(spark, odd):
    import corpus_pipeline
    documents = read_table(spark, odd, "documents")
    left, before = documents, documents.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, odd)
        assert left.schema.names == documents.schema.names
        assert 0 < left.count() <= before
        before = left.count()
    packed = corpus_pipeline.run(spark, odd)
    assert packed.select("doc_id").distinct().count() == before
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 4096").isEmpty()
