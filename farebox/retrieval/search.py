"""Exact top-k cosine search between question vectors and a document store.

Every question must be scored against every document, so the work is a matrix
product. It is cut into cells that pair a block of questions with a block of
documents, both of bounded size. Each cell is one group on the executors: it
multiplies its two blocks with NumPy and passes on only its best ``k`` documents
per question. No vectors reach the driver and no pairs are shuffled.

Scores are ranked after rounding to 6 decimal places, ties going to the smaller
document ID, so results repeat across runs and partitionings.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from farebox.operators.topk import top_per_group

BATCH_SIZE = 4_096
DOCUMENTS = 16_384
BLOCK_CELLS = 250_000
HITS = pa.schema([("question_id", pa.int64()), ("note_id", pa.int64()), ("score", pa.float64()), ("_rounded", pa.float64())])


def _vectors(table: pa.Table) -> np.ndarray:
    flat = table["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.astype(np.float64).reshape(table.num_rows, -1)


def _cell_top_k(k: int, block_cells: int):
    """The best ``k`` documents of a cell for each of its questions.

    Documents are widened to doubles and scored in blocks of at most ``block_cells`` scores.
    Only scores that reach a question's ``k`` best so far are sorted, so a task holds
    little more than its cell's vectors.
    """
    def run(questions: pa.Table, docs: pa.Table) -> pa.Table:
        if not questions.num_rows or not docs.num_rows:
            return HITS.empty_table()
        q_ids, q_mat = questions["question_id"].to_numpy(), _vectors(questions)
        block = max(1, block_cells // len(q_ids))
        least = np.full(len(q_ids), -np.inf)                         # the k-th best rounded score so far
        asked, ids, best = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        for start in range(0, docs.num_rows, block):
            part = docs.slice(start, block)
            scores = _vectors(part) @ q_mat.T                        # documents x questions
            row, question = np.nonzero(~(np.round(scores, 6) < least))
            asked = np.concatenate([asked, question])
            ids = np.concatenate([ids, part["note_id"].to_numpy()[row]])
            best = np.concatenate([best, scores[row, question]])
            order = np.lexsort((ids, -np.round(best, 6), asked))
            rank = np.arange(len(order)) - np.searchsorted(asked[order], asked[order])
            order, rank = order[rank < k], rank[rank < k]
            asked, ids, best = asked[order], ids[order], best[order]
            least[asked[rank == k - 1]] = np.round(best[rank == k - 1], 6)
        return pa.table([q_ids[asked], ids, best, np.round(best, 6)], schema=HITS)
    return run


def _cells(df: DataFrame, size: int) -> int:
    return max(1, -(-df.count() // size))


def _own(id_col: str, cells: int) -> Column:
    return F.pmod(F.xxhash64(id_col), F.lit(cells)).cast("int")


def _every(cells: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(cells - 1)))


def top_k_similar(questions: DataFrame, docs: DataFrame, k: int = 3,
                  batch_size: int = BATCH_SIZE, block_cells: int = BLOCK_CELLS) -> DataFrame:
    """``question_id, rank, note_id, score`` for the ``k`` best documents per question.

    ``questions``: ``(question_id, embedding)``; ``docs``: ``(note_id, embedding)``.
    """
    q_cells, d_cells = _cells(questions, batch_size), _cells(docs, DOCUMENTS)
    left = questions.select("question_id", "embedding", _own("question_id", q_cells).alias("q"), _every(d_cells).alias("d"))
    right = docs.select("note_id", "embedding", _own("note_id", d_cells).alias("d"), _every(q_cells).alias("q"))
    hits = left.groupBy("q", "d").cogroup(right.groupBy("q", "d")).applyInArrow(
        _cell_top_k(k, block_cells), "question_id long, note_id long, score double, _rounded double")
    ranked = top_per_group(hits, ["question_id"],
                           [F.col("_rounded").desc(), F.col("note_id").asc()], k, rank_col="rank")
    return ranked.select("question_id", F.col("rank").cast("int").alias("rank"), "note_id", "score")
