"""Release-note retrieval for chat questions.

The vector store holds one lexical embedding per release note and is rebuilt on
every run. Questions are embedded the same way and matched to their three most
similar notes; the notes' texts then ground each question's prompt.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from farebox.retrieval import completion
from farebox.retrieval.completion import Generate, digest_model
from farebox.retrieval.embedding import embed
from farebox.retrieval.prompts import grounded_prompts
from farebox.retrieval.search import top_k_similar
from farebox.session import table_folder
from farebox.sinks.versions import publish_table
from farebox.sources.tables import read_table


def note_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Lexical embedding of every release note with at least one token."""
    return embed(read_table(spark, root, "release_notes"), "note_id", "body")


def release_notes_embed(spark: SparkSession, root: str, store_path: str | None = None) -> DataFrame:
    """Embed every release note into the vector store, replacing the store."""
    path = store_path or table_folder(spark, "release_note_vectors")
    return publish_table(note_vectors(spark, root), path)


def rag_retrieve_top_k(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The ``k`` release notes most similar to each chat question's prompt."""
    questions = embed(read_table(spark, root, "chat_questions"), "question_id", "prompt")
    return top_k_similar(questions, release_notes_embed(spark, root), k)


def rag_grounded_prompts(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Each chat question with its system message, retrieved note texts and prompt."""
    questions = read_table(spark, root, "chat_questions")
    hits = rag_retrieve_top_k(spark, root, k)
    notes = read_table(spark, root, "release_notes")
    return grounded_prompts(questions, hits, notes)


def batch_complete(spark: SparkSession, root: str, make_generate: Callable[[], Generate] = digest_model,
                   batch_size: int = 16, k: int = 3) -> DataFrame:
    """Answer each chat question without and with its retrieved notes, one error per failed prompt.

    ``make_generate`` builds the caller's language model in each task; the default one
    answers with a digest of the request, which shows what a model would be asked.
    """
    return completion.batch_complete(rag_grounded_prompts(spark, root, k), make_generate, batch_size)


# ---------------------------------------------------------------- the same answers in SQL (DuckDB), for tests

def _embed_sql(table: str, id_col: str, text_col: str) -> str:
    return rf"""
SELECT {id_col}, CAST(sum(n) AS INTEGER) AS n_tokens,
       list_transform(range(256), lambda i:
         CAST(coalesce(list_extract(map_extract(map(list(slot), list(n)), i), 1), 0)
              / sqrt(sum(n * n)) AS FLOAT)) AS embedding
FROM (
  SELECT {id_col}, slot, count(*) AS n FROM (
    SELECT {id_col}, CAST(('0x' || substr(md5(lower(tok)), 7, 2)) AS INTEGER) AS slot
    FROM (SELECT {id_col}, unnest(regexp_extract_all({text_col}, '[\p{{L}}\p{{N}}]+')) AS tok
          FROM {table} WHERE {text_col} IS NOT NULL))
  GROUP BY ALL)
GROUP BY {id_col}
"""


RELEASE_NOTES_EMBED_SQL = _embed_sql("release_notes", "note_id", "body")

RAG_RETRIEVE_TOP_K_SQL = f"""
WITH q AS ({_embed_sql("chat_questions", "question_id", "prompt")}),
     n AS ({RELEASE_NOTES_EMBED_SQL}),
     scored AS (
       SELECT q.question_id, n.note_id,
              list_dot_product(CAST(q.embedding AS DOUBLE[]), CAST(n.embedding AS DOUBLE[])) AS score
       FROM q, n)
SELECT question_id, CAST(rank AS INTEGER) AS rank, note_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY round(score, 6) DESC, note_id) AS rank
  FROM scored)
WHERE rank <= 3
"""

RAG_GROUNDED_PROMPTS_SQL = f"""
WITH hits AS ({RAG_RETRIEVE_TOP_K_SQL}),
ctx AS (
  SELECT h.question_id, list(r.body ORDER BY h.rank) AS context
  FROM hits h JOIN release_notes r ON r.note_id = h.note_id GROUP BY h.question_id)
SELECT c.question_id, c.system_message, coalesce(ctx.context, CAST([] AS VARCHAR[])) AS context, c.prompt
FROM chat_questions c LEFT JOIN ctx ON ctx.question_id = c.question_id
"""

BATCH_COMPLETE_SQL = rf"""
WITH asked AS (
  SELECT question_id, prompt, unnest([false, true]) AS with_context,
         unnest([prompt, array_to_string(list_concat([system_message], context, [prompt]), chr(10))]) AS request
  FROM ({RAG_GROUNDED_PROMPTS_SQL}))
SELECT question_id, with_context,
       CASE WHEN regexp_matches(prompt, '[^\s\p{{Z}}\x0B\x1C-\x1F\x85]') THEN md5(request) END AS answer,
       CASE WHEN NOT coalesce(regexp_matches(prompt, '[^\s\p{{Z}}\x0B\x1C-\x1F\x85]'), false)
            THEN 'ValueError: a question has no text' END AS error
FROM asked
"""
