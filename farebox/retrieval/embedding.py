"""A fixed lexical embedding computed with Spark built-ins.

Tokens are the maximal runs of Unicode letters and digits of a text, each
lower-cased. Every token adds 1 to slot ``int(md5(token)[:8], 16) mod 256`` (the
last two of those eight hex digits), and the vector is divided by its
Euclidean length. Case and punctuation therefore do not matter, and equal
texts get equal vectors.

The work is an explode and two grouped counts: per ``(document, slot)`` and then
per document, where each group holds at most 256 slot counts however long the
document is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

SLOTS = 256
TOKEN_PATTERN = r"[\p{L}\p{N}]+"


def tokens(text: Column) -> Column:
    """Array of raw tokens (not yet lower-cased) of a text column."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN_PATTERN), 0)


def slot_of(token: Column) -> Column:
    return F.conv(F.substring(F.md5(token), 7, 2), 16, 10).cast("int")


def embed(df: DataFrame, id_col: str, text_col: str, out_id: str | None = None) -> DataFrame:
    """``(id, n_tokens int, embedding array<float>)`` for rows with at least one token."""
    out_id = out_id or id_col
    toks = df.select(F.col(id_col).alias("_id"), F.explode(tokens(F.col(text_col))).alias("_tok"))
    slots = toks.select("_id", slot_of(F.lower("_tok")).alias("_slot"))
    per_slot = slots.groupBy("_id", "_slot").agg(F.count(F.lit(1)).alias("_n"))
    per_doc = per_slot.groupBy("_id").agg(
        F.map_from_entries(F.collect_list(F.struct("_slot", "_n"))).alias("_m"),
        F.sum("_n").alias("_total"),
        F.sqrt(F.sum(F.col("_n") * F.col("_n"))).alias("_norm"))
    vector = F.transform(F.sequence(F.lit(0), F.lit(SLOTS - 1)),
                         lambda i: (F.coalesce(F.col("_m")[i], F.lit(0)) / F.col("_norm")).cast("float"))
    return per_doc.select(F.col("_id").alias(out_id), F.col("_total").cast("int").alias("n_tokens"),
                          vector.alias("embedding"))
