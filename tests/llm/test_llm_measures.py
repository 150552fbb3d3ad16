"""Whitening, repetition rules and the filter audit against plain versions of themselves."""

import os
import random
import re
from collections import Counter

import duckdb
import numpy as np
import pytest

from farebox.llm import filter_audit, repetition, spectral, whitening

# Vectors made up for the test; the odd ones are null, hold null or non-finite entries, or have another length.
ODD_VECTORS = [None, [None, 1.0, 2.0], [float("nan"), 0.0, 0.0], [float("inf"), 0.0, 0.0], [1e300, 0.0, 0.0], []]


@pytest.mark.parametrize("values", [[5, 4, 3, 2, 1, 0.5], [1, 1, 1, 1], [2, 2, 1, 1, 0, 0], [1e3, *[1] * 40],
                                    [10.0 ** -k for k in range(30)], [3], [0, 0], [1 + 1e-9 * k for k in range(20)]])
def test_components_are_eigenvectors(values):
    basis = np.linalg.qr(np.random.default_rng(2).standard_normal((len(values),) * 2))[0]
    matrix = basis * values @ basis.T
    found, vectors = spectral.leading_components(matrix, 5)
    scale = max(values) or 1
    np.testing.assert_allclose(found, sorted(values, reverse=True)[:5], atol=1e-13 * scale)
    np.testing.assert_allclose(matrix @ vectors, vectors * found, atol=1e-13 * scale)
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(vectors.shape[1]), atol=1e-13)


def test_whitening_equals_a_dense_solve(spark):
    draw = np.random.default_rng(7)
    wide = draw.standard_normal((60, 6)) * [9, 5, 3, 2, 1, 0.5] + 4
    short = draw.standard_normal((20, 2)) * [3, 1]
    vectors = [*wide.tolist(), *wide[:1].tolist() * 50, *short.tolist(), *ODD_VECTORS, wide[3].tolist()]
    rows = [(i, v, "kept") for i, v in enumerate(vectors)] + [(0, wide[5].tolist(), "again"), (None, wide[6].tolist(), "no id")]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, whitened string")
    found = whitening.whiten(df, whitening.fit_whitening(df, components=4)).toPandas()
    assert len(found) == (60 + 50 + 1 + 2) * 4 + 20 * 2
    assert found["identity_error"].max() < 1e-12
    for dense, first in ((wide, 0), (short, 110)):
        x = np.floor(dense * 64).astype(int) + 1_000_000
        centred = x - x.mean(axis=0)
        values, directions = np.linalg.eigh(centred.T @ centred / len(x))
        values, directions = values[::-1][:4], directions[:, ::-1][:, :4]
        own = found[(found["vec_id"] >= first + 1) & (found["vec_id"] < first + len(x))].sort_values(["vec_id", "component"])
        shape = (len(x) - 1, len(values))
        np.testing.assert_allclose(np.abs(own["whitened"].to_numpy().reshape(shape)),
                                   np.abs(centred @ directions / np.sqrt(values))[1:], atol=1e-9)
        np.testing.assert_allclose(own["explained"].to_numpy().reshape(shape)[0], values / np.var(x, axis=0).sum())
        exact = ((x * len(x) - x.sum(axis=0)) ** 2).sum(axis=1)[1:]
        assert own["deviation"].to_numpy().reshape(shape)[:, 0].tolist() == exact.tolist()
        assert set(own["n"]) == {len(x)}


def test_whitening_of_nothing_and_of_one_vector(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    for rows in (df, df.limit(0)):
        assert whitening.whiten(rows, whitening.fit_whitening(rows)).count() == 0


def _repeats_by_hand(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    inside = {i + k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(5)}
    lines = text.split("\n")
    copies = sum(line in lines[:k] for k, line in enumerate(lines) if re.search(r"[^\x20\x09-\x0D]", line))
    longest = max((n for n in range(len(words)) if len({tuple(words[i:i + n]) for i in range(len(words) - n + 1)}) <= len(words) - n), default=0)
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), copies, len(inside),
            sum(len(words[i]) for i in inside), longest]


def test_repetition_equals_a_plain_count(spark):
    draw = random.Random(8)
    texts = [None, "", " ", "\n\n", "one", "a b\na b\n a b\na b", "word " * 90, "x\x1cy\x85z " * 9, "é <ü>\r日本 " * 9, "a b c d e f a b c d e"]
    texts += ["".join(draw.choices(["ab", "b", "é", " ", " ", "\n", "\t", "#"], k=draw.randrange(160))) for _ in range(150)]
    df = spark.createDataFrame([(None if i == 3 else i // 2, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    rows = repetition.judge(repetition.measure_repetition(df.coalesce(1))).collect()
    assert [[r[name] for name in repetition.MEASURES] for r in rows] == [_repeats_by_hand(t or "") for t in texts]
    assert all(r["base_failed"] == (r["n_words"] < 10 or r["n_repeat_words"] * 5 > r["n_words"]) for r in rows)
    assert repetition.judge(repetition.measure_repetition(df.limit(0))).count() == 0


def test_one_long_repeat_fails_a_text(spark):
    draw = random.Random(1)
    words = ["".join(draw.choices("abcdefgh", k=7)) for _ in range(400)]
    short, long = [" ".join(words + words[50:50 + n]) for n in (20, 75)]
    spread = " ".join(words + [w for k in range(8) for w in (f"new{k}", *words[k * 30:k * 30 + 5])])
    df = spark.createDataFrame([(1, short), (2, long), (3, spread)], "doc_id long, text string")
    assert {r["doc_id"]: r["kept"] for r in repetition.judge(repetition.measure_repetition(df)).collect()} == {1: True, 2: False, 3: True}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_filter_audit_equals_its_statement(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    con = duckdb.connect()
    for name in ("documents", "labels"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{root}/{name}.parquet'")
    want = con.sql(filter_audit.FILTER_AUDIT_SQL)
    got = filter_audit.audited_documents(spark, root).select(want.columns)
    assert sorted(map(tuple, got.collect())) == sorted(want.fetchall())


def test_filter_audit_of_odd_rows(spark):
    # Texts made up for the test. Row 2 is a copy in another part; ids 4 and null stand on equal texts.
    clean = " ".join(f"w{i}" for i in range(60))
    rows = [(1, clean, "a"), (2, clean, "b"), (3, None, None), (4, "x $", ""), (4, "x $", ""), (None, "x $", "b"), (5, "", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "'x' AS part", "0 AS fails", "0 AS id")
    labels = spark.createDataFrame([(2, 1, None), (2, 0, 1), (4, 0, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    rows = filter_audit.audit_orders(filter_audit.mask_cells(docs, labels)).where("filter_order = 'EDCBA'").collect()
    removed = {(r["part"], r["step"]): (r["removed"], r["good_lost"], r["toxic_lost"]) for r in rows if r["removed"]}
    assert removed == {("b", 1): (2, 1, 1), ("", 2): (2, 0, 2), ("b", 2): (1, 0, 0), ("", 5): (1, 0, 0)}
    assert filter_audit.audit_orders(filter_audit.mask_cells(docs.limit(0), labels)).count() == 0
