r"""Personal data, and the terms that give it away.

Four kinds of personal data are found by their form: e-mail addresses, IP addresses,
card numbers and phone numbers. Masking them is not enough when other words point to
the same person. How much a term reveals is measured over the whole corpus: the
information that its presence in a line gives about a protected value in that line or
the ones next to it, as a share of all the information that naming the value would
give. Terms above one threshold are replaced by a general mark, and terms above a
higher one are removed, wherever they occur. A term counts only if it stands near the
value in several different places. Places whose words mostly agree count as copies of
each other, so exact and near copies prove nothing.

Everything runs as built-in column expressions. No pattern matches across a line end
or backtracks over a long run. Positions count characters, ends excluded. Null texts
are treated as empty.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from farebox.llm.staging import Staging
from farebox.sources.tables import read_table

GENERALISE_FROM, REMOVE_FROM = 0.8, 0.95   # share of a value's information that a term reveals
MIN_PLACES = 5                             # different places in which term and value stand together
SIGNATURE = 4                              # smallest hashes that two places must share to count as copies
MIN_TERM_CHARS = 3

# In order of precedence. A match can only begin where a run of its characters does,
# or where the last match ended, which spares a search from every place inside a run.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
MARKS = {"email": "[EMAIL]", "ip": "[IP]", "card": "[CARD]", "phone": "[PHONE]", "general": "[TERM]", "removed": ""}
KINDS = list(MARKS)
_HINTS = {"email": "@", "ip": ".", "phone": "+"}
_SPANS = "array<struct<start:int,kind:int,stop:int,value:string>>"
_BYTE = r"^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, r"[^0-9]", "")


def _valid(kind: str, match: Column) -> Column:
    """Whether a match of the kind's pattern is such a value."""
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda part: part.rlike(_BYTE))
    if kind == "card":
        return F.char_length(_digits(match)).between(12, 19) & F.call_function("luhn_check", _digits(match))
    if kind == "phone":
        return F.char_length(_digits(match)).between(9, 15)
    return F.lit(True)


def _located(text: Column, matches: Column, pattern: Column, kind: str, valid: Callable[[Column], Column]) -> Column:
    """Spans of the valid ``matches``: lengths of matches and of the text between them, added up."""
    between = F.slice(F.split(text, pattern, -1), 1, F.size(matches))
    pieces = F.zip_with(between, matches, lambda gap, match: F.struct(F.char_length(gap).alias("gap"), match.alias("match")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("found"))

    def add(done: Column, piece: Column) -> Column:
        begin = done["at"] + piece["gap"]
        end = begin + F.char_length(piece["match"])
        span = F.array(F.struct(begin.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("stop"),
                                piece["match"].alias("value"))).cast(_SPANS)
        return F.struct(end.alias("at"), F.when(valid(piece["match"]), F.concat(done["found"], span))
                        .otherwise(done["found"]).alias("found"))

    found = F.aggregate(pieces, start, add, lambda done: done["found"])
    return F.when(F.size(matches) > 0, found).otherwise(F.array().cast(_SPANS))


def find_personal_data(df: DataFrame, text_col: str = "text", spans_col: str = "spans") -> DataFrame:
    """Add ``spans_col``: start, kind (a place in ``KINDS``), stop and value, by start and kind."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    none = F.array().cast("array<string>")
    # Matches are columns of their own, so that each text is searched once per kind.
    matches = {kind: f"_{spans_col}_{kind}" for kind in PATTERNS}
    found = df.withColumns({
        matches[kind]: F.when(text.contains(_HINTS.get(kind, "")), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))).otherwise(none)
        for kind, pattern in PATTERNS.items()})
    spans = [_located(text, F.col(matches[kind]), F.lit(pattern), kind, lambda m, kind=kind: _valid(kind, m))
             for kind, pattern in PATTERNS.items()]
    return found.withColumn(spans_col, F.array_sort(F.concat(*spans))).drop(*matches.values())


def _terms(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda term: F.char_length(term) >= MIN_TERM_CHARS)


def _places(found: DataFrame, text_col: str) -> DataFrame:
    """``line`` and its ``place``: the line with the ones before and after it."""
    lines = F.split(F.col(text_col), "\n")
    rows = found.where(F.col(text_col).isNotNull()).select(lines.alias("lines")).select(
        "lines", F.posexplode("lines").alias("at", "line"))
    near = F.concat_ws("\n", F.get("lines", F.col("at") - 1), F.col("line"), F.get("lines", F.col("at") + 1))
    return rows.select("line", near.alias("place"))


def _without_values(text: Column) -> Column:
    for pattern in PATTERNS.values():
        text = F.regexp_replace(text, pattern, " ")
    return text


def _term_hash(seed: int) -> Callable[[Column], Column]:
    return lambda term: F.xxhash64(F.lit(seed), term)


def _count_places(standing: DataFrame, wanted: DataFrame) -> DataFrame:
    """In how many different places each term of ``wanted`` stands."""
    return (standing.join(wanted.select("term").distinct(), "term")
            .groupBy("term").agg(F.count_distinct("place").alias("n_term")))


def disclosing_terms(found: DataFrame, staging: Staging, text_col: str = "text", spans_col: str = "spans") -> DataFrame | None:
    """``term`` and whether to remove it, for terms that reveal a protected value; None if no term does.

    Each line counts with its neighbours as one place, and equal places count once. With
    n(t, v) places that have the term in their line and the value in any, n(t), n(v) and N
    places in all, a term reveals log(N n(t, v) / n(t) n(v)) of the log(N / n(v)) that the
    value itself tells.
    """
    places = find_personal_data(_places(found.where(F.size(spans_col) > 0), text_col).distinct(), "place", "held")
    places = places.where(F.size("held") > 0).withColumn("bare", _without_values(F.col("line")))
    values = F.array_distinct(F.transform("held", lambda s: F.xxhash64(s["kind"], F.lower(s["value"]))))
    together = places.select(F.explode(values).alias("value"), F.array_distinct(_terms(F.col("bare"))).alias("terms"),
                             F.array_distinct(_terms(_without_values(F.col("place")))).alias("context"),
                             F.xxhash64("place").alias("place"), (F.col("bare") == F.col("line")).alias("whole"))
    # The two smallest hashes of a place's terms per seed: without the term itself, one is always left.
    together = staging.store(together.select("value", "terms", "place", "whole", *[
        F.slice(F.array_sort(F.transform("context", _term_hash(seed))), 1, 2).alias(f"least{seed}")
        for seed in range(SIGNATURE)]))
    value_places = staging.store(together.groupBy("value").agg(F.count(F.lit(1)).alias("n_value")).where(F.col("n_value") >= MIN_PLACES))
    # Two places share a smallest hash as often as their terms agree, and all of them only if most terms do.
    signature = [F.when(F.get(f"least{seed}", F.lit(0)) == _term_hash(seed)(F.col("term")), F.get(f"least{seed}", F.lit(1)))
                 .otherwise(F.get(f"least{seed}", F.lit(0))).alias(f"mark{seed}") for seed in range(SIGNATURE)]
    alike = (together.join(value_places, "value").withColumn("term", F.explode("terms"))
             .groupBy("value", "n_value", "term", *signature).agg(F.count(F.lit(1)).alias("n")))
    different = F.pow(F.sum("n"), 2) / F.sum(F.col("n") * F.col("n"))
    pairs = staging.store(alike.groupBy("value", "n_value", "term").agg(F.sum("n").alias("n_both"), different.alias("different"))
                          .where(F.col("different") >= MIN_PLACES))
    corpus = _places(found, text_col).select("line", F.xxhash64("place").alias("place"))
    total = corpus.agg(F.approx_count_distinct("place")).first()[0] + 1.0
    revealed = F.log(total * F.col("n_both") / (F.col("n_term") * F.col("n_value"))) / F.log(F.lit(total) / F.col("n_value"))
    # A term stands in at least as many places as it does near personal data, in lines that hold none themselves (and so keep
    # their words whole). This drops common words before the lines of all texts are counted.
    near = _count_places(together.where("whole").select("place", F.explode("terms").alias("term")), pairs)
    most = F.when(F.col("n_value") < total, revealed).otherwise(GENERALISE_FROM)
    pairs = staging.store(pairs.join(near, "term", "left").fillna(1, "n_term").where(most >= GENERALISE_FROM).drop("n_term"))
    everywhere = _count_places(corpus.select("place", F.explode(_terms(F.col("line"))).alias("term")), pairs)
    terms = (pairs.join(everywhere, "term").groupBy("term").agg(F.max(revealed).alias("revealed"))
             .where(F.col("revealed") >= GENERALISE_FROM).select("term", (F.col("revealed") >= REMOVE_FROM).alias("remove")))
    terms = staging.store(terms)
    return None if terms.isEmpty() else terms


def _add_terms(found: DataFrame, terms: DataFrame, id_col: str, text_col: str, spans_col: str) -> DataFrame:
    """Add the spans of disclosing terms that lie outside personal data."""
    held = (found.select(F.col(id_col).alias("_held_by"), F.explode(F.array_distinct(_terms(F.col(text_col)))).alias("term"))
            .join(terms, "term").groupBy("_held_by").agg(
                F.array_sort(F.collect_set(F.when(~F.col("remove"), F.col("term")))).alias("_general"),
                F.array_sort(F.collect_set(F.when(F.col("remove"), F.col("term")))).alias("_removed")))
    joined = found.join(held, found[id_col].eqNullSafe(held["_held_by"]), "left")
    more = []
    for kind in ("general", "removed"):
        listed = F.col(f"_{kind}")
        pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.array_join(listed, "|"), F.lit(r")(?![\p{L}\p{N}])"))
        text = F.col(text_col)
        spans = _located(text, F.regexp_extract_all(text, pattern, F.lit(0)), pattern, kind, lambda m: F.lit(True))
        more.append(F.when(F.size(listed) > 0, spans).otherwise(F.array().cast(_SPANS)))
    base = F.col(spans_col)
    outside = F.filter(F.concat(*more), lambda t: ~F.exists(base, lambda b: (b["start"] < t["stop"]) & (t["start"] < b["stop"])))
    return joined.withColumn(spans_col, F.array_sort(F.concat(base, outside))).drop("_held_by", "_general", "_removed")


def find_disclosures(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", spans_col: str = "spans") -> DataFrame:
    """``df`` with the spans of personal data and of every term that reveals it."""
    found = find_personal_data(df, text_col, spans_col)
    terms = disclosing_terms(found, Staging(df.sparkSession, "personal-data"), text_col, spans_col)
    return found if terms is None else _add_terms(found, terms, id_col, text_col, spans_col)


def masked(text: Column, spans: Column) -> Column:
    """``text`` with the mark of its kind in place of each span; overlapping ones share the first's."""
    marks = F.array(*[F.lit(mark) for mark in MARKS.values()])
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def add(done: Column, span: Column) -> Column:
        part = F.concat(F.substring(text, done["at"] + 1, span["start"] - done["at"]), marks[span["kind"]])
        return F.struct(F.greatest(done["at"], span["stop"]).alias("at"),
                        F.when(span["start"] >= done["at"], F.concat(done["parts"], F.array(part)))
                        .otherwise(done["parts"]).alias("parts"))

    joined = F.aggregate(spans, start, add, lambda done: F.concat(
        F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.char_length(text))))
    return F.when(F.size(spans) > 0, joined).otherwise(text)


def _is(kind: int) -> Callable[[Column], Column]:
    return lambda other: other == kind


def _listed(spans: Column) -> Column:
    """``kind:start:stop`` of all spans, comma-joined."""
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["stop"])), ",")


def personal_data_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Count and locate the personal data of every document."""
    found = find_disclosures(read_table(spark, root, "documents").select("doc_id", "text"))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [F.size(F.array_remove(F.transform(kinds, _is(k)), False)).cast("long").alias(f"n_{kind}")
              for k, kind in enumerate(PATTERNS)]
    base = F.filter("spans", lambda s: s["kind"] < len(PATTERNS))
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
