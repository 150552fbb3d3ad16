"""A quality classifier trained by co-training.

Two classifiers look at different sides of a page. One sees what the text is made
of: frequencies of hashed three-byte sequences. The other sees what is known about
the page: its source and language, its length and how its lines are laid out. Both
start from the labelled pages. In each round, each classifier labels the unlabelled
pages that it is surest about, and the other one trains on those labels too. As most
pages are good, a poor one is easily taken for good, so that label needs more certainty.

Pages kept out of training calibrate the two scores and weigh them against each
other, which gives one probability per document.

Labelled pages are sampled by a hash of the id when there are very many. All other
pages take part in fitting: their views are worked out once and stored, and tasks sum
over them in each round. They get their labels anew every time, as both classifiers
learn. Null and empty texts get the lowest score.
Without labels of both kinds every other document scores one half and is kept.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass, replace
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from farebox.llm.staging import Staging
from farebox.sources.tables import read_table

LABELLED_ROWS = 6_000
ROUNDS = 3
STEPS = 3                 # fitting steps per round, each of which reads all unlabelled pages
SURE = (3.5, 7.0)         # log odds from which a classifier labels a page as poor, or as good, for the other
TRUST = 0.1               # most that such labels weigh together, against the labelled pages of their kind
MOST_SPREAD = 8.0         # standard deviations
# These penalties gave the least log loss on labelled pages left out of fitting, at 250 and at 1,200 labels.
VIEW_PENALTY, COMBINED_PENALTY = 1.0, 0.1
KEEP_FROM = 0.3
BUCKETS = 256
SOURCES, LANGUAGES = 16, 8
_LAYOUT = 8
PAGE_COLUMNS = ("lang", "source")
VIEWS = ("content", "page")


def content_view(data: bytes) -> np.ndarray:
    """Square roots of the shares of hashed three-byte sequences, and how words repeat."""
    codes = np.frombuffer(data, np.uint8).astype(np.uint32)
    if len(codes) < 3:
        return np.zeros(BUCKETS + 2, np.float32)
    mixed = (codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1] * np.uint32(0x85EBCA77) + codes[2:] * np.uint32(0xC2B2AE3D))
    shares = np.bincount(mixed >> np.uint32(24), minlength=BUCKETS) / (len(codes) - 2)
    words = data.split()
    again = sum(map(eq, words, words[1:])) / max(1, len(words))
    return np.sqrt([*shares, again, len(set(words)) / max(1, len(words))]).astype(np.float32)


def page_view(data: bytes, lang: str | None, source: str | None) -> np.ndarray:
    """Source, language, length and line layout of a page."""
    view = np.zeros(SOURCES + LANGUAGES + _LAYOUT, np.float32)
    view[zlib.crc32((source or "").encode()) % SOURCES] = 1
    view[SOURCES + zlib.crc32((lang or "").encode()) % LANGUAGES] = 1
    lines = [line for line in data.split(b"\n") if line]
    lengths = np.fromiter(map(len, lines), float, len(lines)) if lines else np.zeros(1)
    blanks = data.count(b" ")
    view[SOURCES + LANGUAGES:] = (
        np.log1p(len(data)), np.log1p(len(lines)), np.log1p(lengths.mean()), np.log1p(lengths.max()),
        1 - len(set(lines)) / max(1, len(lines)), lengths.std() / max(1.0, lengths.mean()),
        blanks / max(1, len(data)), sum(line[:1].islower() for line in lines) / max(1, len(lines)))
    return view


def _views(text: str | None, lang: str | None, source: str | None) -> tuple[np.ndarray, np.ndarray]:
    data = (text or "").encode()
    return content_view(data), page_view(data, lang, source)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Logistic:
    """Logistic regression on standardised columns; the last weight is the bias."""
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    penalty: float

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, penalty: float = VIEW_PENALTY, steps: int = 40) -> "Logistic":
        model = cls(x.mean(0), x.std(0) + 1e-4, np.zeros(x.shape[1] + 1), penalty)
        for _ in range(steps):
            model = model.stepped(model.sums(x, y))
        return model

    def columns(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.clip((x - self.mean) / self.scale, -MOST_SPREAD, MOST_SPREAD), np.ones(len(x))]).astype(np.float64)

    def logit(self, x: np.ndarray) -> np.ndarray:
        return self.columns(x) @ self.weights

    def sums(self, x: np.ndarray, y: np.ndarray | int) -> np.ndarray:
        """A bound on the curvature and, as the last row, the gradient of the rows given.

        With this bound no step overshoots, also where a row's label contradicts its score.
        """
        z = self.columns(x)
        logit = z @ self.weights
        size = np.maximum(np.abs(logit), 1e-6)
        return np.vstack([(z * (np.tanh(size / 2) / (2 * size))[:, None]).T @ z, z.T @ (_sigmoid(logit) - y)])

    def stepped(self, sums: np.ndarray) -> "Logistic":
        """The model after one step down."""
        ridge = np.full(len(self.weights), self.penalty)
        ridge[-1] = 1e-3
        step = np.linalg.solve(sums[:-1] + np.diag(ridge), sums[-1] + ridge * self.weights)
        return replace(self, weights=self.weights - step)


@dataclass
class QualityModel:
    content: Logistic
    page: Logistic
    combined: Logistic

    def score(self, content: np.ndarray, page: np.ndarray) -> np.ndarray:
        both = np.column_stack([self.content.logit(content), self.page.logit(page)])
        return _sigmoid(self.combined.logit(np.clip(both, -8, 8)))


def _lessons(pages: DataFrame, teachers: list[Logistic], learners: list[Logistic]) -> list[list[tuple[int, np.ndarray]]]:
    """For each learner and label: how many pages the other view's teacher is sure about, and their sums.

    Each task adds up its own pages. The tasks' sums are added in about as many groups
    as each group has members, so neither a group nor the caller holds many of them.
    """
    sizes = [(len(m.weights) + 1) * len(m.weights) for m in learners for _ in (0, 1)]

    def added(batches):
        counts, sums = np.zeros(4), [np.zeros((len(m.weights) + 1, len(m.weights))) for m in learners for _ in (0, 1)]
        for batch in batches:
            if not batch.num_rows:
                continue
            views = [batch.column(k).flatten().to_numpy().reshape(batch.num_rows, -1) for k in (0, 1)]
            for k in (0, 1):
                sure = teachers[1 - k].logit(views[1 - k])
                for label, chosen in enumerate((sure <= -SURE[0], sure >= SURE[1])):
                    counts[2 * k + label] += chosen.sum()
                    sums[2 * k + label] += learners[k].sums(views[k][chosen], label)
        yield pa.RecordBatch.from_arrays([pa.array([np.concatenate([counts, *map(np.ravel, sums)]).tobytes()], pa.binary())], names=["sums"])

    def total(table: pa.Table) -> pa.Table:
        return pa.table({"sums": pa.array([sum(np.frombuffer(s.as_py()) for s in table["sums"]).tobytes()], pa.binary())})

    parts = pages.select(*VIEWS).mapInArrow(added, "sums binary")
    groups = int(np.ceil(len(pages.inputFiles()) ** 0.5))
    rows = parts.groupBy(F.pmod(F.spark_partition_id(), F.lit(groups))).applyInArrow(total, "sums binary").collect()
    flat = sum((np.frombuffer(r["sums"]) for r in rows), np.zeros(4 + sum(sizes)))
    tables = np.split(flat[4:], np.cumsum(sizes)[:-1])
    return [[(int(flat[2 * k + c]), tables[2 * k + c].reshape(-1, len(m.weights))) for c in (0, 1)] for k, m in enumerate(learners)]


def co_train(views: tuple[np.ndarray, np.ndarray], labels: np.ndarray, unlabelled: DataFrame, rounds: int = ROUNDS) -> QualityModel:
    """Two classifiers that pass each other their surest labels, and their calibrated combination.

    ``views`` and ``labels`` describe the labelled pages; ``unlabelled`` holds the views of all others.
    """
    calibration = np.arange(len(labels)) % 4 == 0
    train = ~calibration if len(set(labels[~calibration])) == 2 else np.ones(len(labels), bool)
    x, y = [v[train] for v in views], labels[train]
    known = np.bincount(y, minlength=2)
    models = [Logistic.fit(v, y) for v in x]
    for _ in range(rounds):
        teachers = models
        for _ in range(STEPS):
            stepped = []
            for model, own, lessons in zip(models, x, _lessons(unlabelled, teachers, models)):
                # However many pages the teacher is sure about, they weigh no more than this share of the labelled ones.
                taught = sum(min(1.0, TRUST * known[c] / max(1, n)) * sums for c, (n, sums) in enumerate(lessons))
                stepped.append(model.stepped(model.sums(own, y) + taught))
            models = stepped
    held = calibration if len(set(labels[calibration])) == 2 else train
    logits = np.column_stack([m.logit(v[held]) for m, v in zip(models, views)])
    return QualityModel(*models, Logistic.fit(np.clip(logits, -8, 8), labels[held], penalty=COMBINED_PENALTY))


def _page_columns(df: DataFrame) -> list:
    return [F.coalesce(F.col(c).cast("string"), F.lit("None")).alias(c) if c in df.columns
            else F.lit(None).cast("string").alias(c) for c in PAGE_COLUMNS]


def _page_views(batches):
    """Id and both views of each page."""
    for batch in batches:
        made = [_views(*(value.as_py() for value in row)) for row in zip(*batch.columns[1:])]
        yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array([m[k] for m in made], pa.list_(pa.float32())) for k in (0, 1))],
                                         names=["id", *VIEWS])


def fit_quality(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", labelled_rows: int = LABELLED_ROWS) -> QualityModel | None:
    """Co-train on about ``labelled_rows`` labelled pages at most and all unlabelled ones; None without labels of both kinds."""
    known = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id"))
             .agg((F.min(label_col) > 0).cast("int").alias("target")))
    pages = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), *_page_columns(documents)).where("text <> ''")
    views = pages.mapInArrow(_page_views, f"id {documents.schema[id_col].dataType.simpleString()}, content array<float>, page array<float>")
    stored = Staging(documents.sparkSession, "quality").store(views.join(known, "id", "left"))
    place = F.pmod(F.xxhash64("id", F.lit("quality")), F.lit(1_000_000))
    total = stored.where("target is not null").count()
    rows = stored.where(F.col("target").isNotNull() & (place < int(1_000_000 * min(1, labelled_rows / max(1, total))))).toPandas()
    if rows["target"].nunique() < 2:
        return None
    # In a fixed order, so that the model does not depend on which task finishes first.
    rows = rows.iloc[np.lexsort((rows["target"], rows["content"].map(np.sum), rows["id"]))]
    return co_train(tuple(np.stack(rows[view]) for view in VIEWS), rows["target"].to_numpy(int), stored.where("target is null"))


def score_quality(df: DataFrame, model: QualityModel | None, text_col: str = "text", keep_text: bool = False) -> DataFrame:
    """``df`` with ``quality`` from 0 to 1 for each whole text, and without its text unless asked.

    A column named ``quality`` is replaced.
    """
    kept = [c for c in df.columns if c != "quality" and (keep_text or c != text_col)]
    schema = ", ".join([*(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in kept), "quality double"])
    page = [c if c in df.columns else None for c in PAGE_COLUMNS]

    def run(batches):
        for batch in batches:
            column = {name: batch.column(k) for k, name in enumerate(batch.schema.names)}
            about = [map(str, column[c].to_pylist()) if c else [None] * batch.num_rows for c in page]
            views, filled = [], []
            for text, lang, source in zip(column[text_col], *about):
                text = text.as_py()
                views.append(_views(text, lang, source))
                filled.append(bool(text))
            scores = model.score(*(np.stack(v) for v in zip(*views))) if model and views else np.full(len(views), 0.5)
            yield pa.RecordBatch.from_arrays([*(column[c] for c in kept), pa.array(np.where(filled, scores, 0.0))],
                                             names=[*kept, "quality"])

    return df.mapInArrow(run, schema)


def good_documents(spark: SparkSession, root: str) -> DataFrame:
    """Score every document and say whether a training corpus should keep it."""
    documents = read_table(spark, root, "documents").select("doc_id", "text", *PAGE_COLUMNS)
    scored = score_quality(documents, fit_quality(documents, read_table(spark, root, "labels")))
    return scored.select("doc_id", "quality", (F.col("quality") >= KEEP_FROM).alias("keep"))
