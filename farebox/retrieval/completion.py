"""Running prompts through a caller's language model, in batches on the executors.

The model is supplied as a factory so that each task builds one handle (a client or a
loaded model) and reuses it for all its prompts. A failure is recorded per prompt in an
``error`` column instead of failing the job, so one bad prompt cannot stop a large run.
Each question is asked twice, without and with its retrieved context, so that the two
answers can be compared side by side.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

# Takes the requests and the questions in them; returns one answer per request.
Generate = Callable[[list[str | None], list[str | None]], list[str]]

OUTPUT_SCHEMA = "question_id long, with_context boolean, answer string, error string"


def digest_model() -> Generate:
    """A stand-in for a language model: it answers with the MD5 of the request.

    It refuses a batch that holds a question without text.
    """
    def generate(requests: list[str | None], questions: list[str | None]) -> list[str]:
        if any(q is None or not q.strip() for q in questions):
            raise ValueError("a question has no text")
        return [hashlib.md5(r.encode("utf-8")).hexdigest() for r in requests]
    return generate


def requests_of(prompts: DataFrame) -> DataFrame:
    """Two requests per question: the prompt alone, and after its system message and context."""
    parts = F.concat(F.array("system_message"), F.coalesce("context", F.array().cast("array<string>")),
                     F.array("prompt"))
    pair = F.array(F.struct(F.lit(False).alias("with_context"), F.col("prompt").alias("request")),
                   F.struct(F.lit(True).alias("with_context"), F.array_join(parts, "\n").alias("request")))
    return prompts.select("question_id", "prompt", F.inline(pair))


def _ask(generate: Generate, requests: list, questions: list) -> list[tuple[str | None, str | None]]:
    """``(answer, error)`` per request; a failed batch is asked again one by one."""
    try:
        answers = list(generate(requests, questions))
        if len(answers) != len(requests):
            raise ValueError(f"{len(answers)} answers for {len(requests)} requests")
        return [(a, None) for a in answers]
    except Exception as failure:
        if len(requests) == 1:
            return [(None, f"{type(failure).__name__}: {failure}")]
        return [_ask(generate, [r], [q])[0] for r, q in zip(requests, questions)]


def _answers(batches: Iterator[pa.RecordBatch], make_generate: Callable[[], Generate],
             batch_size: int) -> Iterator[pa.RecordBatch]:
    """Answer the requests of one task.

    Only the texts of ``batch_size`` requests at a time become Python strings, as retrieved
    notes can be long.
    """
    generate = make_generate()
    for batch in batches:
        found = []
        for start in range(0, batch.num_rows, batch_size):
            part = batch.slice(start, batch_size)
            found += _ask(generate, part["request"].to_pylist(), part["prompt"].to_pylist())
        yield pa.RecordBatch.from_arrays(
            [batch["question_id"], batch["with_context"], pa.array([a for a, _ in found], pa.string()),
             pa.array([e for _, e in found], pa.string())], ["question_id", "with_context", "answer", "error"])


def batch_complete(prompts: DataFrame, make_generate: Callable[[], Generate] = digest_model,
                   batch_size: int = 16) -> DataFrame:
    """Answer every grounded prompt (``question_id, system_message, context, prompt``) twice."""
    return requests_of(prompts).mapInArrow(lambda batches: _answers(batches, make_generate, batch_size), OUTPUT_SCHEMA)
