"""Grounded prompts: system message, retrieved texts in rank order, question."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def grounded_prompts(questions: DataFrame, hits: DataFrame, docs: DataFrame) -> DataFrame:
    """One row per question: ``question_id, system_message, context, prompt``.

    ``hits``: ``(question_id, rank, note_id)``; ``docs``: ``(note_id, body)``.
    Each question's context holds at most k texts, so collecting them per
    question is bounded. Questions without hits get an empty context.
    """
    texts = hits.join(docs.select("note_id", "body"), "note_id")
    contexts = (texts.groupBy("question_id")
                     .agg(F.sort_array(F.collect_list(F.struct("rank", "body"))).alias("_ctx"))
                     .select("question_id", F.transform("_ctx", lambda s: s["body"]).alias("context")))
    joined = questions.join(contexts, "question_id", "left")
    empty = F.array().cast("array<string>")
    return joined.select("question_id", "system_message",
                         F.coalesce(F.col("context"), empty).alias("context"), "prompt")
