"""Toxic passages by maximum-scoring segments.

Training compares toxic and clean labelled documents: each word and word beginning
gets a log-odds weight with a Dirichlet prior, lowered by two standard errors so
that chance differences count for nothing. A document is then scanned once. Words
with weight add to a running score, every other word takes a little away, and the
stretches that no extension or cut would improve are its maximal passages.

How high a passage scores by chance in a clean text follows an extreme-value law
that depends on the text's length. Each passage's score is turned into that chance,
the significant ones are combined, and the share of toxic documents in training
makes a probability of it.

A document whose best passage is nothing unusual in a clean text, or that has none,
gets the share of toxic ones among such training documents. That score stays below
the threshold: labels are often chosen to hold many toxic texts, and their make-up
alone must not mark a document. Without a lexicon every document is of this kind.

Null and empty texts have no words and so score like any text without passages.
Documents with equal texts train as one; a text labelled both ways counts as toxic.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from farebox.llm.staging import Staging
from farebox.sources.tables import read_table

TRAINING_ROWS = 20_000     # labelled documents that a model is fitted on, chosen by hash
LEXICON_SIZE = 50_000      # most certain words and beginnings that a model keeps
PRIOR_SHARE = 0.01         # weight of the Dirichlet prior, as a share of the training documents
CAUTION = 2.5              # standard errors by which weights are lowered
MIN_DOCUMENTS = 4          # toxic documents that a word must occur in
DRIFT = 0.25               # what a word without weight takes off a passage
SIGNIFICANT = 0.05         # chance in a clean text below which a passage is reported
USUAL = 0.3                # chance in a clean text from which a passage says nothing
THRESHOLD = 0.3
BEGINNINGS = (4, 5, 6)     # characters
KNOWN_WORDS = 500_000

# Lower-case letters and everything beyond ASCII belong to words.
_LETTERS = bytes(b if 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256))
SCORED = "toxicity double, passages array<struct<start:int,stop:int,chance:double>>"
_PASSAGES = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("chance", pa.float64())]))


def _lower(text: str) -> str:
    """Lower case with as many characters as before."""
    low = text.lower()
    return low if len(low) == len(text) else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)


def words_of(text: str | None) -> list[bytes]:
    return _lower(text).encode().translate(_LETTERS).split() if text else []


def _features(word: str) -> list[str]:
    """The word itself, and its beginnings marked as such."""
    return [word, *(f"{word[:n]}*" for n in BEGINNINGS if len(word) >= n)]


@dataclass
class ToxicityModel:
    weights: dict[str, float] = field(default_factory=dict)
    decay: float = 1.0       # how fast chance scores thin out
    share: float = 0.5       # toxic documents among the training documents
    quiet: float = 0.0       # score of a document without an unusual passage

    def chance(self, score: float, words: int) -> float:
        """How likely a clean text of so many words has a passage of this score."""
        return -math.expm1(-min(50.0, max(1, words) * math.exp(-self.decay * score)))


class _WordWeights(dict):
    """Weights of words, worked out when a word is first met."""

    def __init__(self, model: ToxicityModel):
        self.known = model.weights

    def __missing__(self, word: bytes) -> float:
        if len(self) > KNOWN_WORDS:
            self.clear()
        weight = max((self.known.get(f, 0.0) for f in _features(word.decode("utf-8", "replace"))), default=0.0)
        self[word] = weight
        return weight


def maximal_passages(places: list[int], weights: list[float], drift: float = DRIFT) -> list[tuple[int, int, float]]:
    """All maximal scoring passages as (first word, word after the last, score), in linear time.

    ``places`` are the positions of the words with a positive weight; every word
    between them counts as minus ``drift``.
    """
    found: list[tuple[int, int, float, float, int]] = []  # start, stop, sum before, sum after, link
    total, last = 0.0, -1
    for place, weight in zip(places, weights):
        total -= drift * (place - last - 1)
        start, stop, before = place, place + 1, total
        total, last = total + weight, place
        earlier = len(found) - 1
        while True:
            while earlier >= 0 and found[earlier][2] >= before:
                earlier = found[earlier][4]
            if earlier < 0 or found[earlier][3] >= total:
                found.append((start, stop, before, total, earlier))
                break
            start, before, link = found[earlier][0], found[earlier][2], found[earlier][4]
            del found[earlier:]
            earlier = link
    return [(start, stop, after - before) for start, stop, before, after, _ in found]


def _training_sample(documents: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str,
                     most: int) -> DataFrame:
    """Distinct labelled texts, at most about ``most`` of them, chosen by a hash of the id."""
    known = labels.where(F.col(label_col).isNotNull()).groupBy(id_col).agg(F.max(label_col).alias("toxic"))
    share = min(1.0, most / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64(id_col, F.lit("training")), F.lit(1_000_000)) < int(share * 1_000_000))
    texts = documents.where(F.col(text_col).isNotNull()).select(id_col, F.col(text_col).alias("text"))
    return (texts.join(F.broadcast(chosen), id_col)  # at most about ``most`` ids
            .groupBy(F.xxhash64("text").alias("text_hash")).agg(F.max("toxic").alias("toxic"), F.first("text").alias("text"))
            .select("text", F.col("toxic").cast("int").alias("toxic")))


def _document_counts(batches):
    """In how many clean and toxic documents of the task each feature occurs."""
    schema = pa.schema([("feature", pa.string()), ("clean", pa.int64()), ("toxic", pa.int64())])
    for batch in batches:
        counts = ({}, {})
        for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            own = counts[1 if toxic else 0]
            for feature in set(chain.from_iterable(_features(w.decode("utf-8", "replace")) for w in set(words_of(text)))):
                own[feature] = own.get(feature, 0) + 1
        features = list(counts[0].keys() | counts[1].keys())
        yield pa.RecordBatch.from_arrays([pa.array(features, pa.string()),
                                          *(pa.array([c.get(f, 0) for f in features], pa.int64()) for c in counts)],
                                         schema=schema)


def _decay(positive: np.ndarray, words: int, drift: float) -> float:
    """The rate at which expected chance scores balance: mean of exp(rate * score) is one.

    One more positive word than was seen guards against a lexicon that clean
    training texts never touched.
    """
    scores = np.append(positive, positive.max(initial=1.0))
    rest = max(1, words - len(positive))
    low, high = 1e-3, 5.0
    for _ in range(60):
        middle = (low + high) / 2
        mean = (np.exp(np.minimum(700, middle * scores)).sum() + rest * math.exp(-middle * drift)) / (len(scores) + rest)
        low, high = (middle, high) if mean < 1 else (low, middle)
    return low


def fit_toxicity(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", training_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit a model on labelled documents; without both kinds of labels it has no lexicon."""
    sample = Staging(documents.sparkSession, "toxicity").store(
        _training_sample(documents, labels, id_col, text_col, label_col, training_rows))
    sizes = {r["toxic"]: r["n"] for r in sample.groupBy((F.col("toxic") > 0).alias("toxic")).agg(F.count(F.lit(1)).alias("n")).collect()}
    clean, toxic = sizes.get(False, 0), sizes.get(True, 0)
    if not clean or not toxic:
        return ToxicityModel()
    counts = (sample.mapInArrow(_document_counts, "feature string, clean long, toxic long")
              .groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))
    prior_documents = PRIOR_SHARE * (clean + toxic)
    prior = PRIOR_SHARE * (F.col("clean") + F.col("toxic"))
    with_toxic, with_clean = F.col("toxic") + prior, F.col("clean") + prior
    odds = (F.log(with_toxic / (toxic + prior_documents - with_toxic)) -
            F.log(with_clean / (clean + prior_documents - with_clean)))
    error = F.sqrt(1 / with_toxic + 1 / F.greatest(with_clean, F.lit(0.5)))
    lexicon = (counts.where(F.col("toxic") >= MIN_DOCUMENTS)
               .select("feature", (odds / error).alias("certainty"), (odds - CAUTION * error).alias("weight"))
               .where(F.col("weight") > 2)
               .orderBy(F.col("certainty").desc(), "feature").limit(LEXICON_SIZE))
    model = ToxicityModel({r["feature"]: r["weight"] for r in lexicon.collect()}, share=toxic / (clean + toxic))

    def clean_scores(batches):
        weights = _WordWeights(model)
        for batch in batches:
            scores, words = [], 0
            for text in batch.column(0).to_pylist():
                own = words_of(text)
                words += len(own)
                scores += [w for w in map(weights.__getitem__, own) if w > 0]
            values, counts = np.unique(np.round(scores, 1), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array([0.0, *values]), pa.array([words, *counts], pa.int64())],
                                             names=["weight", "n"])

    seen = {r["weight"]: r["n"] for r in sample.where("toxic = 0").select("text")
            .mapInArrow(clean_scores, "weight double, n long").groupBy("weight").agg(F.sum("n").alias("n")).collect()}
    positive = np.repeat([w for w in seen if w > 0], [n for w, n in seen.items() if w > 0])
    model.decay = _decay(positive, seen.get(0.0, 0), DRIFT)
    # As yet, exactly the documents without an unusual passage score 0.
    quiet = score_toxicity(sample.withColumnRenamed("toxic", "known"), model).where("toxicity = 0")
    missed, all_quiet = quiet.agg(F.count_if(F.col("known") > 0), F.count(F.lit(1))).first()
    model.quiet = min((missed + 1) / (all_quiet + 2), model.share, THRESHOLD / 2)
    return model


def _assess(model: ToxicityModel, text: str, words: int, places: list[int], weights: list[float]):
    """Probability and significant passages (in characters) of one document."""
    passages = [(a, b, model.chance(s, words)) for a, b, s in maximal_passages(places, weights)]
    least = min(chance for _, _, chance in passages)
    if least >= USUAL:
        return model.quiet, []
    significant = [p for p in passages if p[2] < SIGNIFICANT]
    # The best passage counts in full, further ones by how far they pass the limit.
    evidence = -math.log(max(1e-300, least))
    evidence += sum(math.log(SIGNIFICANT / max(1e-300, c)) for c in sorted(c for _, _, c in significant)[1:])
    odds = model.share / (1 - model.share) * math.exp(min(600.0, evidence))
    spans = []
    if significant:
        coded = _lower(text).encode()
        ends = np.flatnonzero(np.diff(np.frombuffer(b" " + coded.translate(_LETTERS) + b" ", np.uint8) != 0x20))
        for first, after, chance in significant:
            start, stop = int(ends[2 * first]), int(ends[2 * after - 1])
            begin = len(coded[:start].decode())
            spans.append({"start": begin, "stop": begin + len(coded[start:stop].decode()), "chance": chance})
    return odds / (1 + odds), spans


def score_toxicity(df: DataFrame, model: ToxicityModel, text_col: str = "text", keep_text: bool = False) -> DataFrame:
    """``df`` with ``toxicity`` (0 to 1) and the significant ``passages``, and without its text unless asked.

    Columns of these two names are replaced.
    """
    kept = [c for c in df.columns if c not in ("toxicity", "passages") and (keep_text or c != text_col)]
    schema = ", ".join([*(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in kept), SCORED])

    def run(batches):
        known = _WordWeights(model)
        for batch in batches:
            scores, spans = [], []
            for value in batch.column(batch.schema.get_field_index(text_col)):
                text = value.as_py()
                own = words_of(text)
                weights = np.fromiter(map(known.__getitem__, own), float, len(own))
                places = np.flatnonzero(weights)
                score, found = (_assess(model, text, len(own), places.tolist(), weights[places].tolist())
                                if len(places) else (model.quiet, []))
                scores.append(score)
                spans.append(found)
            columns = [batch.column(batch.schema.get_field_index(c)) for c in kept]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(scores, pa.float64()), pa.array(spans, _PASSAGES)],
                                             names=[*kept, "toxicity", "passages"])

    return df.mapInArrow(run, schema)


def held_out(id_col: str = "doc_id"):
    """Documents that never train a model: a quarter, by a checksum of the id."""
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(4)) == 2


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Score every document with a model that never saw the held-out quarter."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    labels = read_table(spark, root, "labels").where(~held_out())
    scored = score_toxicity(documents, fit_toxicity(documents, labels))
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"),
                         F.size("passages").alias("n_passages"))
