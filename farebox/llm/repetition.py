r"""Quality rules on text that repeats itself, from suffix arrays.

Words are maximal runs of anything but ASCII white space. The suffixes of a document's
words are sorted; neighbours in that order share the longest beginnings. An interval of
neighbours that share a beginning is a repeated substring, and the deepest interval that
holds a suffix is as long as the longer of the beginnings it shares with its two
neighbours. From every place the text repeats for that many words, so these spans, put
together, are all words inside repeated substrings. Overlapping occurrences count.

Many documents are sorted at once: words of different documents never count as equal, so
no repeat crosses a border. Ranks of twice as many words follow from the ranks before,
and only suffixes that still tie are sorted again; text without long repeats needs few steps.

A document fails when it has too few words, when repeated substrings of at least
``WINDOW`` words hold too large a share of its words or of its characters, or when one
repeated substring alone is too long a share of the text.

Defined cases: a null text has no words, so it fails like an empty one; ids may be null or
repeated, each row is judged alone; other columns are not read. A single text of any
length is held in one task, like the row that carries it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from farebox.sources.tables import read_table

WINDOW = 5                # words from which on a repeated substring counts
MIN_WORDS = 10
MOST_REPEATED = 0.20      # share of words inside repeated substrings
MOST_REPEATED_CHARS = 0.25
LONGEST_REPEAT = 0.15     # words of the longest repeated substring, as a share of all words
BATCH_BYTES = 4 << 20     # text sorted at once, or one document if that is longer

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "repeat_chars", "longest_repeat"]
_SPACE, _SYMBOL = np.zeros(256, bool), np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_SYMBOL[list(b"#*$%&|<>")] = True


def repeat_lengths(symbols: np.ndarray) -> np.ndarray:
    """For each place, the length of the longest substring from there that also starts elsewhere.

    ``symbols`` are numbers from 0; the last one, and any that bounds a document, must be unique.
    """
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    new = np.r_[True, symbols[order[1:]] != symbols[order[:-1]]] if n else np.zeros(0, bool)
    ranks = np.empty(n, np.int64)  # of a suffix: where its group of equal beginnings starts in the order
    ranks[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    levels, width = [], 1
    while True:
        levels.append(ranks.astype(np.int32) if n < 1 << 31 else ranks.copy())
        tied = np.flatnonzero(~(new & np.r_[new[1:], True]))
        if not len(tied):
            break
        suffixes = order[tied]
        first, second = ranks[suffixes], ranks[suffixes + width]
        again = np.lexsort((second, first))
        first, second, suffixes = first[again], second[again], suffixes[again]
        order[tied] = suffixes
        starts = np.r_[True, (first[1:] != first[:-1]) | (second[1:] != second[:-1])]
        new[tied] = starts
        ranks[suffixes] = np.maximum.accumulate(np.where(starts, tied, 0))
        width *= 2
    shared = np.zeros(max(n - 1, 0), np.int64)
    pairs = np.flatnonzero(levels[0][order[1:]] == levels[0][order[:-1]])
    one, other = order[:-1][pairs], order[1:][pairs]
    for level in range(len(levels) - 1, -1, -1):  # binary digits of the shared length, highest first
        equal = levels[level][one] == levels[level][other]
        step = np.where(equal, 1 << level, 0)
        shared[pairs] += step
        one, other = one + step, other + step
    longest = np.zeros(n, np.int64)
    if n > 1:
        longest[order] = np.maximum(np.r_[0, shared], np.r_[shared, 0])
    return longest


def _pieces(data: np.ndarray, ends: np.ndarray, keep: np.ndarray) -> np.ndarray:
    """Numbers of equal pieces: ``data`` without what ``keep`` leaves out, cut at ``ends`` (counted in kept bytes)."""
    offsets = pa.py_buffer(np.r_[0, ends].astype(np.int64))
    pieces = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends), [None, offsets, pa.py_buffer(data[keep])])
    return pieces.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)


def measure_texts(data: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    """``MEASURES`` of the UTF-8 texts ``data[bounds[k]:bounds[k + 1]]``."""
    n_texts = len(bounds) - 1
    sizes = np.diff(bounds)
    text_of = np.repeat(np.arange(n_texts), sizes)
    word = ~_SPACE[data]
    point = word & ((data & 0xC0) != 0x80)  # first byte of a character

    def per_text(texts: np.ndarray, amounts: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(texts, amounts, n_texts).astype(np.int64)

    begins = np.zeros(len(data) + 1, bool)
    begins[bounds] = True
    starts = np.flatnonzero(word & (begins[:-1] | ~np.r_[False, word[:-1]]))
    words_of = text_of[starts]
    before = np.r_[0, np.cumsum(word)]           # bytes of words before each place
    ends = np.r_[before[starts[1:]], before[-1]] if len(starts) else np.zeros(0, np.int64)
    chars = np.diff(np.r_[0, np.cumsum(point[word])][np.r_[0, ends]])
    n_words = per_text(words_of)

    # A border after each text's words, and words numbered apart in each text.
    places = np.arange(len(starts)) + words_of
    symbols = np.empty(len(starts) + n_texts, np.int64)
    same = _pieces(data, ends, word) if len(starts) else np.zeros(0, np.int64)
    apart = words_of * (same.max(initial=0) + 1) + same
    symbols[places] = apart
    borders = np.cumsum(n_words) + np.arange(n_texts)
    symbols[borders] = apart.max(initial=0) + 1 + np.arange(n_texts)
    longest = repeat_lengths(symbols)
    long = np.flatnonzero(longest >= WINDOW)
    change = np.bincount(long, minlength=len(symbols) + 1) - np.bincount(long + longest[long], minlength=len(symbols) + 1)
    covered = (np.cumsum(change)[:-1] > 0)[places]
    peak = np.zeros(n_texts, np.int64)
    np.maximum.at(peak, words_of, longest[places])

    # Lines end at a line feed or with the text.
    feed = data == 0x0A
    line_starts = np.flatnonzero(begins[:-1] | np.r_[False, feed[:-1]])
    line_ends = np.r_[line_starts[1:], len(data)] if len(line_starts) else line_starts
    kept = np.r_[0, np.cumsum(~feed)]
    held = before[line_ends] > before[line_starts]
    lines = _pieces(data, kept[line_ends], ~feed) if len(line_starts) else np.zeros(0, np.int64)
    lines_of = text_of[line_starts]
    distinct = np.unique((lines_of * (lines.max(initial=0) + 1) + lines)[held])
    n_dup_lines = per_text(lines_of[held]) - per_text(distinct // (lines.max(initial=0) + 1))
    return {"n_words": n_words, "word_chars": per_text(text_of[point]), "n_symbols": per_text(text_of[_SYMBOL[data]]),
            "n_dup_lines": n_dup_lines, "n_repeat_words": per_text(words_of[covered]),
            "repeat_chars": per_text(words_of, chars * covered), "longest_repeat": peak}


def _measure(batches):
    for batch in batches:
        texts = batch.column(1)
        if not len(texts):
            continue
        bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + BATCH_BYTES, "right")) - 1)
            part = bounds[first:last + 1]
            found = measure_texts(data[part[0]:part[-1]], part - part[0])
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), *map(pa.array, found.values())],
                                             names=[batch.schema.names[0], *found])
            first = last


def _with_large_texts(batches):
    """The batches with 64-bit text offsets, whatever Spark sends."""
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1).cast(pa.large_binary())], names=batch.schema.names)


def measure_repetition(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and the ``MEASURES`` of each row's text."""
    rows = df.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("_text"))
    kind = df.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(lambda batches: _measure(_with_large_texts(batches)),
                           f"`{id_col}` {kind}, " + ", ".join(f"{name} long" for name in MEASURES))


def judge(measured: DataFrame) -> DataFrame:
    """Add ``base_failed``, for the plain limits on words, and ``kept``, for all limits."""
    words, n_repeat = F.col("n_words"), F.col("n_repeat_words")
    base = (words < MIN_WORDS) | (n_repeat * 100 > words * round(100 * MOST_REPEATED))
    repeats = ((F.col("repeat_chars") > F.col("word_chars") * MOST_REPEATED_CHARS) |
               (F.col("longest_repeat") > words * LONGEST_REPEAT))
    return measured.withColumns({"base_failed": base, "kept": ~(base | repeats)})


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which documents repeat themselves too much, with the counts behind the verdict."""
    judged = judge(measure_repetition(read_table(spark, root, "documents")))
    return judged.select("doc_id", *MEASURES[:5], "base_failed", "kept", *MEASURES[5:])
