"""Byte-level BPE encoding and decoding by tree reduction.

A text is halved until its parts are small, the parts are encoded on their own,
and neighbours are joined again. Joining two parts is associative: only tokens
around the seam can change, so a window around it is encoded anew and grows until
both its ends lie where a blank follows a visible character. The split pattern
always ends a match there and looks at nothing before it, so tokens outside the
window are those of the whole text. Decoding concatenates the bytes of the halves
up the same tree.

Ids equal those of encoding the whole text in one go. Null texts encode as empty
ones; an empty text has no ids.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from farebox.sources.tables import read_table

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_CHARS = 4096
LEAF_TOKENS = 4096
BATCH_CHARS = 1_000_000
# A position where matches of the split pattern end whatever stands around it.
_STABLE = re.compile(r"\S(?=[ \n\r\t])")


def default_ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@lru_cache(maxsize=4)
def load_encoding(ranks_path: str, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """The encoding of a rank file (base64 token and rank per line), kept per process."""
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def _seam(left: str, right: str) -> tuple[int, int]:
    """How many characters of ``left`` and ``right`` a re-encoded window must cover."""
    size = 32
    while True:
        start = max(0, len(left) - size)
        cuts = [m.end() for m in _STABLE.finditer(left, start)]
        if cuts or start == 0:
            before = len(left) - (cuts[-1] if cuts else 0)
            break
        size *= 2
    size = 32
    while True:
        cut = _STABLE.search(right, 0, size)
        if cut or size >= len(right):
            return before, cut.end() if cut else len(right)
        size *= 2


def encode_tree(encoding: tiktoken.Encoding, text: str, leaf: int = LEAF_CHARS) -> list[int]:
    """Ids of ``text``: halves encoded recursively and joined over a stable window."""
    if len(text) <= leaf:
        return encoding.encode_ordinary(text)
    middle = len(text) // 2
    left, right = text[:middle], text[middle:]
    left_ids, right_ids = encode_tree(encoding, left, leaf), encode_tree(encoding, right, leaf)
    before, after = _seam(left, right)
    tail, head = left[len(left) - before:], right[:after]
    keep = len(left_ids) - len(encoding.encode_ordinary(tail))
    skip = len(encoding.encode_ordinary(head))
    return left_ids[:keep] + encoding.encode_ordinary(tail + head) + right_ids[skip:]


def decode_tree(encoding: tiktoken.Encoding, ids: list[int], leaf: int = LEAF_TOKENS) -> bytes:
    """Bytes of ``ids``: the halves' bytes, concatenated up the tree."""
    if len(ids) <= leaf:
        return encoding.decode_bytes(ids)
    middle = len(ids) // 2
    return decode_tree(encoding, ids[:middle], leaf) + decode_tree(encoding, ids[middle:], leaf)


def _slices(sizes: list[int], most: int) -> Iterator[tuple[int, int]]:
    """Runs of rows whose sizes add up to about ``most``, at least one row each."""
    start, total = 0, 0
    for row, size in enumerate(sizes):
        total += size
        if total >= most:
            yield start, row + 1
            start, total = row + 1, 0
    if start < len(sizes):
        yield start, len(sizes)


def _with_column(df: DataFrame, out_col: str, kind, convert) -> DataFrame:
    """``df`` with ``out_col`` replaced or added, computed on Arrow batches."""
    kept = [c for c in df.columns if c != out_col]
    schema = StructType([*(df.schema[c] for c in kept), StructField(out_col, kind)])

    def run(batches):
        for batch in batches:
            yield from convert(batch, kept)

    return df.mapInArrow(run, schema)


def encode(df: DataFrame, text_col: str = "text", ids_col: str = "ids",
           ranks_path: str | None = None) -> DataFrame:
    """Replace ``text_col`` by ``ids_col``, the token ids of each whole text."""
    path = ranks_path or default_ranks_path()

    def convert(batch, kept):
        encoding = load_encoding(path)
        texts = batch.column(batch.schema.get_field_index(text_col))
        sizes = [n or 0 for n in pc.utf8_length(texts).to_pylist()]
        for start, stop in _slices(sizes, BATCH_CHARS):
            part = batch.slice(start, stop - start)
            ids = [encode_tree(encoding, t or "") for t in texts.slice(start, stop - start).to_pylist()]
            columns = [part.column(part.schema.get_field_index(c)) for c in kept]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(ids, pa.list_(pa.int32()))],
                                             names=[*kept, ids_col])

    coded = _with_column(df, ids_col, ArrayType(IntegerType()), convert)
    return coded.drop(text_col) if text_col != ids_col else coded


def decode(df: DataFrame, ids_col: str = "ids", bytes_col: str = "bytes",
           ranks_path: str | None = None) -> DataFrame:
    """Add ``bytes_col``, the UTF-8 bytes that the ids stand for; null ids give no bytes."""
    path = ranks_path or default_ranks_path()

    def convert(batch, kept):
        encoding = load_encoding(path)
        ids = batch.column(batch.schema.get_field_index(ids_col))
        sizes = [n or 0 for n in pc.list_value_length(ids).to_pylist()]
        for start, stop in _slices(sizes, BATCH_CHARS):
            part = batch.slice(start, stop - start)
            run = ids.slice(start, stop - start)
            flat = run.flatten().to_numpy(zero_copy_only=False)
            ends = np.cumsum(sizes[start:stop])
            texts = [decode_tree(encoding, flat[end - n:end].tolist()) for n, end in zip(sizes[start:stop], ends)]
            columns = [part.column(part.schema.get_field_index(c)) for c in kept]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(texts, pa.binary())],
                                             names=[*kept, bytes_col])

    return _with_column(df, bytes_col, BinaryType(), convert)


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document, decode its ids, and return digests of both."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    coded = decode(encode(documents))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                        F.sha2("bytes", 256).alias("decoded_sha256"))
