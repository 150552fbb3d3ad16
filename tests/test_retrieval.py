"""Lexical embeddings and exact top-k search against plain Python and NumPy."""

import hashlib
import math
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import regex

from farebox.plans import rag
from farebox.retrieval.embedding import embed
from farebox.retrieval.prompts import grounded_prompts
from farebox.retrieval.search import BATCH_SIZE, BLOCK_CELLS, _cell_top_k, top_k_similar

TOKEN = regex.compile(r"[\p{L}\p{N}]+")


def python_embedding(text):
    counts = [0] * 256
    toks = [t.lower() for t in TOKEN.findall(text or "")]
    for t in toks:
        counts[int(hashlib.md5(t.encode("utf-8")).hexdigest()[:8], 16) % 256] += 1
    norm = math.sqrt(sum(c * c for c in counts))
    return len(toks), [c / norm for c in counts] if norm else None


def test_embedding_matches_plain_python(spark):
    # Made-up texts: punctuation, case, non-ASCII letters, digits and empty bodies.
    texts = [(1, "Release 2.24: Bucket, bucket & BUCKET!"), (2, "Durée naïve 日志 Σίσυφος x_y"),
             (3, ""), (4, None), (5, "--- ***"), (6, "Release 2.24: Bucket, bucket & BUCKET!")]
    df = spark.createDataFrame(texts, "id bigint, body string")
    got = {r["id"]: (r["n_tokens"], r["embedding"]) for r in embed(df, "id", "body").collect()}
    assert set(got) == {1, 2, 6}
    for i, text in texts:
        if i in got:
            n, vec = python_embedding(text)
            assert got[i][0] == n
            assert np.allclose(got[i][1], vec, rtol=1e-6, atol=1e-7)
    assert got[1][1] == got[6][1]


def test_top_k_matches_brute_force(spark, sf001):
    from farebox.sources.tables import read_table
    questions = embed(read_table(spark, sf001, "chat_questions"), "question_id", "prompt")
    notes = rag.note_vectors(spark, sf001)
    got = {(r["question_id"], r["rank"]): r["note_id"] for r in top_k_similar(questions, notes, 3).collect()}
    q = {r["question_id"]: np.array(r["embedding"], dtype=np.float32).astype(float) for r in questions.collect()}
    d = {r[0]: np.array(r[1], dtype=np.float32).astype(float) for r in notes.select("note_id", "embedding").collect()}
    for qid, qv in q.items():
        ranked = sorted(d, key=lambda n: (-round(float(qv @ d[n]), 6), n))[:3]
        assert [got[(qid, k)] for k in range(1, len(ranked) + 1)] == ranked


def test_top_k_in_several_question_batches(spark, sf001):
    from farebox.sources.tables import read_table
    questions = embed(read_table(spark, sf001, "chat_questions"), "question_id", "prompt")
    notes = rag.note_vectors(spark, sf001)
    one = sorted(tuple(r) for r in top_k_similar(questions, notes, 3).collect())
    many = sorted(tuple(r) for r in top_k_similar(questions, notes, 3, batch_size=7).collect())
    assert one == many
    spread = notes.repartition(3)
    blocks = sorted(tuple(r) for r in top_k_similar(questions, spread, 3, block_cells=40).collect())
    assert [r[:3] for r in one] == [r[:3] for r in blocks]
    assert np.allclose([r[3] for r in one], [r[3] for r in blocks], rtol=1e-12)


def test_prompts_keep_questions_without_hits(spark):
    # Made-up questions and notes.
    questions = spark.createDataFrame([(1, "sys", "Which flow?"), (2, "sys", None)],
                                      "question_id bigint, system_message string, prompt string")
    hits = spark.createDataFrame([(1, 2, 20), (1, 1, 10)], "question_id bigint, rank int, note_id bigint")
    docs = spark.createDataFrame([(10, "first"), (20, "second")], "note_id bigint, body string")
    got = {r["question_id"]: r["context"] for r in grounded_prompts(questions, hits, docs).collect()}
    assert got == {1: ["first", "second"], 2: []}


@pytest.mark.parametrize("batch_size", [1, 16])
def test_a_failed_prompt_changes_no_other_answer(spark, batch_size):
    from farebox.retrieval.completion import batch_complete

    def make_generate():
        # A made-up model for the test: echoes the request, fails on one word.
        def generate(requests, questions):
            if any("explode" in (q or "") for q in questions):
                raise RuntimeError("refused")
            return [f"<{r}>" for r in requests]
        return generate

    prompts = spark.createDataFrame(
        [(1, "sys", ["one", "two"], "Which flow?"), (2, "sys", [], "Please explode"), (3, "sys", None, "Why?")],
        "question_id bigint, system_message string, context array<string>, prompt string").coalesce(1)
    rows = {(r["question_id"], r["with_context"]): (r["answer"], r["error"])
            for r in batch_complete(prompts, make_generate, batch_size).collect()}
    assert rows == {(1, False): ("<Which flow?>", None), (1, True): ("<sys\none\ntwo\nWhich flow?>", None),
                    (2, False): (None, "RuntimeError: refused"), (2, True): (None, "RuntimeError: refused"),
                    (3, False): ("<Why?>", None), (3, True): ("<sys\nWhy?>", None)}


def test_tied_scores_rank_the_smaller_id_first(spark):
    # Made-up notes: two identical bodies tie on every question.
    notes = spark.createDataFrame([(7, "flow trigger"), (3, "flow trigger"), (5, "unrelated words")],
                                  "note_id bigint, body string")
    questions = spark.createDataFrame([(1, "trigger flow?")], "question_id bigint, prompt string")
    hits = top_k_similar(embed(questions, "question_id", "prompt"), embed(notes, "note_id", "body"), 3)
    assert [r["note_id"] for r in hits.orderBy("rank").collect()] == [3, 7, 5]


def _random_vectors(rows, id_col, seed):
    """Made-up unit vectors for the test."""
    vectors = np.random.default_rng(seed).random((rows, 256), dtype=np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    offsets = np.arange(rows + 1, dtype=np.int32) * 256
    return pa.table({id_col: np.arange(rows), "embedding": pa.ListArray.from_arrays(offsets, vectors.reshape(-1))})


def test_a_full_cell_is_searched_in_little_memory():
    questions, notes = _random_vectors(BATCH_SIZE, "question_id", 1), _random_vectors(3_000, "note_id", 2)
    tracemalloc.start()
    hits = _cell_top_k(3, BLOCK_CELLS)(questions, notes)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert hits.num_rows == 3 * BATCH_SIZE
    assert peak < 50_000_000


def test_long_requests_are_unpacked_one_batch_at_a_time():
    # Made-up requests of 20,000 characters each.
    from farebox.retrieval.completion import _answers, digest_model
    rows = 2_000
    batch = pa.RecordBatch.from_pydict({"question_id": list(range(rows)), "with_context": [True] * rows,
                                        "prompt": ["Why?"] * rows, "request": ["flow " * 4_000] * rows})
    tracemalloc.start()
    answers = [r for part in _answers(iter([batch]), digest_model, 16) for r in part["answer"].to_pylist()]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert answers == [hashlib.md5(b"flow " * 4_000).hexdigest()] * rows
    assert peak < 5_000_000
