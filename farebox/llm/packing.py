"""Packing documents into fixed-length token windows.

Documents keep their order. Each task joins its documents' tokens into one run
and chooses where windows end by dynamic programming: a window costs its padding
plus a penalty for the place of its cut, which is nothing after a document, little
after a sentence and more inside one. The best earlier cut of a window is the
minimum over a sliding range, which a monotone queue keeps at constant cost, so
the search is linear in the number of possible cuts. A task's last window is the
only one that stays partly empty.

Every document ends with an end token. Null and empty texts are just that token.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections import deque
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from farebox.sources.tables import read_table

WINDOW = 4096
END_TOKEN = 2
SENTENCE_PENALTY = 4
INNER_PENALTY = 16
INNER_STEP = 64           # possible cuts inside sentences longer than this many tokens
RUN_TOKENS = 1 << 20      # tokens that one search spans
KNOWN_WORDS = 1_000_000   # distinct words whose ids a process remembers

# How the vocabulary's own pre-tokenizer splits lower-case text.
WORD_PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
# Unicode white space; str.split() would also split at the four ASCII separators.
_SEPARATORS = regex.compile(r"[\x1c-\x1f]")
_SPACE = regex.compile(r"\s+")
_SENTENCE_ENDS = (".", "!", "?", "…", "。", "！", "？")


def default_vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _byte_of_symbol() -> dict[str, int]:
    """Bytes by the printable symbols that byte-level vocabularies write for them."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


class WordIds:
    """Token ids of words, each distinct word encoded once per process.

    The vocabulary marks word ends. A blank after each word part stands for that
    mark here, so a whole list of new words is encoded in a single call.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        special = {t["content"] for t in content["added_tokens"]}
        symbols = _byte_of_symbol()
        ranks = {}
        for token, rank in content["model"]["vocab"].items():
            if token not in special:
                body = token.removesuffix("</w>")
                ranks[bytes(symbols[c] for c in body) + b" " * (body != token)] = rank
        self.encoding = tiktoken.Encoding("words", pat_str=r"[^ \n]+ |\n", mergeable_ranks=ranks, special_tokens={})
        self.newline = ranks[b"\n"]
        self.clear()

    def clear(self) -> None:
        self.codes: dict[str, int] = {}
        self.ids = np.zeros(0, np.uint32)
        self.starts = np.zeros(1, np.int64)

    def learn(self, words: set[str]) -> None:
        new = sorted(words - self.codes.keys())
        if not new:
            return
        marked = WORD_PARTS.sub(r"\g<0> ", "\n".join(new) + "\n")
        coded = np.asarray(self.encoding.encode_to_numpy(marked), np.uint32)
        breaks = np.flatnonzero(coded == self.newline)
        lengths = np.diff(breaks, prepend=-1) - 1
        self.codes.update(zip(new, range(len(self.codes), len(self.codes) + len(new))))
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(lengths)])
        self.ids = np.concatenate([self.ids, coded[coded != self.newline]])

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many each word has."""
        if len(self.codes) > KNOWN_WORDS:
            self.clear()
        self.learn(set(words))
        codes = np.fromiter(map(self.codes.__getitem__, words), np.int64, len(words))
        starts = self.starts[codes]
        lengths = self.starts[codes + 1] - starts
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        return self.ids[np.arange(total) + np.repeat(starts - (ends - lengths), lengths)], lengths


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    return WordIds(path)


def split_words(text: str) -> list[str]:
    """Blank-separated words of a text as the vocabulary's normalizer leaves it."""
    if not text.isascii():
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ")  # no final sigma
    text = text.lower()
    return [w for w in _SPACE.split(text) if w] if _SEPARATORS.search(text) else text.split()


def choose_cuts(positions: np.ndarray, penalties: np.ndarray, window: int = WINDOW) -> list[int]:
    """Indices of the cuts that end each window, for the least padding plus penalties.

    ``positions`` are token counts before each possible cut, rising from 0 in steps
    of at most ``window``; the last one is always cut.
    """
    places, costs = positions.tolist(), penalties.tolist()
    back = [0] * len(places)
    queue: deque[tuple[int, int, int]] = deque([(0, 0, 0)])  # value, position, index
    for j in range(1, len(places)):
        here = places[j]
        while queue[0][1] < here - window:
            queue.popleft()
        best, _, back[j] = queue[0]
        value = best + window + costs[j]  # cost up to here plus position, the part that later windows compare
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, here, j))
    cuts, j = [], len(places) - 1
    while j > 0:
        cuts.append(j)
        j = back[j]
    return cuts[::-1]


class _Run:
    """Documents of one task, from the first token that has no window yet."""

    def __init__(self, window: int):
        self.window = window
        self.sequence = TaskContext.get().partitionId() << 32 if TaskContext.get() else 0
        self.rows: list[tuple] = []              # doc_id, start, length, tokens of the document
        self.tokens = np.zeros(0, np.uint32)
        self.cuts = np.zeros(0, np.int64)        # possible cuts, as token counts
        self.costs = np.zeros(0, np.int64)

    def add(self, rows: list[tuple], tokens: np.ndarray, cuts: np.ndarray, costs: np.ndarray) -> None:
        self.cuts = np.concatenate([self.cuts, len(self.tokens) + cuts])
        self.costs = np.concatenate([self.costs, costs])
        self.tokens = np.concatenate([self.tokens, tokens])
        self.rows += rows

    def pack(self, last: bool) -> list[tuple]:
        """Pieces of all windows; unless it is the ``last`` call, the final window's tokens stay."""
        positions = np.concatenate([[0], self.cuts])
        chosen = choose_cuts(positions, np.concatenate([[0], self.costs]), self.window)
        ends = [int(positions[j]) for j in chosen]
        if not last:
            ends.pop()
        pieces, at, row, used = [], 0, 0, 0
        for end in ends:
            offset = 0
            while at < end:
                doc_id, start, length, total = self.rows[row]
                size = min(length - used, end - at)
                pieces.append((doc_id, start + used, size, self.tokens[at:at + size].tobytes(), total,
                               self.sequence, offset))
                at, offset, used = at + size, offset + size, used + size
                if used == length:
                    row, used = row + 1, 0
            self.sequence += 1
        rest = self.rows[row:]
        if used:
            doc_id, start, length, total = rest[0]
            rest[0] = (doc_id, start + used, length - used, total)
        later = self.cuts > at
        self.rows, self.tokens = rest, self.tokens[at:]
        self.cuts, self.costs = self.cuts[later] - at, self.costs[later]
        return pieces


def _coded(vocabulary: WordIds, doc_ids: list, texts: list[str | None], end_token: int):
    """Rows, tokens, possible cuts and their penalties of some documents."""
    words, counts = [], []
    for text in texts:
        own = split_words(text) if text else []
        words += own
        counts.append(len(own))
    ids, lengths = vocabulary.encode(words)
    word_ends = np.concatenate([[0], np.cumsum(lengths)])
    last_words = np.cumsum(counts)
    bounds = word_ends[last_words]
    sizes = np.diff(bounds, prepend=0) + 1
    tokens = np.insert(ids, bounds, np.uint32(end_token))
    # Each document before a word has added one end token.
    documents_before = np.repeat(np.arange(len(counts)), counts)
    stops = np.fromiter((w.endswith(_SENTENCE_ENDS) for w in words), bool, len(words))
    sentences = (word_ends[1:] + documents_before)[stops]
    documents = np.cumsum(sizes)
    cuts = np.concatenate([sentences, documents])
    costs = np.concatenate([np.full(len(sentences), SENTENCE_PENALTY), np.zeros(len(documents), np.int64)])
    order = np.argsort(cuts, kind="stable")
    cuts, costs = cuts[order], costs[order]
    gaps = np.diff(cuts, prepend=0)
    long = np.flatnonzero(gaps > INNER_STEP)
    if len(long):
        inner = np.concatenate([np.arange(cuts[g] - gaps[g] + INNER_STEP, cuts[g], INNER_STEP) for g in long])
        cuts = np.concatenate([cuts, inner])
        costs = np.concatenate([costs, np.full(len(inner), INNER_PENALTY)])
        order = np.argsort(cuts, kind="stable")
        cuts, costs = cuts[order], costs[order]
    return [(d, 0, int(n), int(n)) for d, n in zip(doc_ids, sizes)], tokens, cuts, costs


def pack(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW,
         end_token: int = END_TOKEN, vocabulary_path: str | None = None) -> DataFrame:
    """One row per piece of a document in a window, in the order of ``df``.

    ``start`` counts the document's tokens before the piece, ``token_bytes`` holds
    its ids as little-endian 32-bit numbers, ``doc_tokens`` the document's tokens
    in all, and ``sequence_id`` and ``offset`` say where the piece lies.
    """
    path = vocabulary_path or default_vocabulary_path()
    schema = StructType([StructField(id_col, df.schema[id_col].dataType), StructField("start", LongType()),
                         StructField("length", LongType()), StructField("token_bytes", BinaryType()),
                         StructField("doc_tokens", LongType()), StructField("sequence_id", LongType()),
                         StructField("offset", IntegerType())])
    step = min(INNER_STEP, window)
    if step < INNER_STEP:
        raise ValueError(f"a window must hold at least {INNER_STEP} tokens")

    def run(batches):
        vocabulary, state, kinds = word_ids(path), _Run(window), None

        def out(pieces):
            columns = [pa.array(c, t) for c, t in zip(zip(*pieces), kinds)]
            return pa.RecordBatch.from_arrays(columns, names=schema.names)

        for batch in batches:
            kinds = [batch.schema.field(0).type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int32()]
            sizes = np.cumsum(pc.fill_null(pc.utf8_length(batch.column(1)), 0).to_numpy(zero_copy_only=False))
            start = 0
            while start < len(sizes):  # a few million characters at a time, or one longer text
                done = sizes[start - 1] if start else 0
                stop = max(start + 1, int(np.searchsorted(sizes, done + 2 * RUN_TOKENS, "right")))
                part = batch.slice(start, stop - start)
                state.add(*_coded(vocabulary, part.column(0).to_pylist(), part.column(1).to_pylist(), end_token))
                start = stop
                if len(state.tokens) >= RUN_TOKENS and (pieces := state.pack(last=False)):
                    yield out(pieces)
        if state.rows:
            yield out(state.pack(last=True))

    return df.select(id_col, text_col).mapInArrow(run, schema)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pack every document into windows of 4096 tokens; ids are returned as a checksum."""
    pieces = pack(read_table(spark, root, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("token_bytes").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", F.col("offset").cast("long").alias("offset"))
