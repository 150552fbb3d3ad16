"""What each text filter removes, for every order in which filters can be applied.

Filters overlap: what one removes depends on those before it. The audit first counts
documents per part (their source) and per set of failed filters, a bit mask. These
cells are all that is needed: at most 32 per part, however many documents there are.
A recursive query then extends prefixes of filters by each unused letter, joins the
part's cells and carries the filters applied so far as bits; every level of the
recursion adds the counts of its own step. The longest prefixes are the orders.

Defined cases: null texts are empty, a null part is the empty string, and part, labels
and ids never change what a text fails. Copies are counted over the whole table: a
document fails when a smaller id has the same text; one without an id never does, nor
do repeated rows of one id because of each other. Of several labels for an id the
highest counts. An empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from farebox.llm.staging import Staging
from farebox.sources.tables import read_table

LETTERS = "ABCDE"
MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITALS_PERCENT = 5
SPACE = r"[\x20\x09-\x0D]+"

ORDERS_SQL = """
WITH RECURSIVE audit (part, filter_order, applied, steps) AS (
  SELECT part, '', 0, CAST(array() AS ARRAY<STRUCT<
    kept: BIGINT, removed: BIGINT, redundant: BIGINT, unique_fails: BIGINT, good_lost: BIGINT, toxic_lost: BIGINT>>)
  FROM {cells}
  UNION ALL
  SELECT a.part, concat(a.filter_order, letter), a.applied | bit, concat(a.steps, array(
    aggregate(c.cells, named_struct('kept', 0L, 'removed', 0L, 'redundant', 0L,
                                    'unique_fails', 0L, 'good_lost', 0L, 'toxic_lost', 0L),
      (sums, cell) -> named_struct(
        'kept', sums.kept + if(cell.fails & (a.applied | bit) = 0, cell.n, 0),
        'removed', sums.removed + if(cell.fails & (a.applied | bit) = bit, cell.n, 0),
        'redundant', sums.redundant + if(cell.fails & bit <> 0 AND cell.fails & a.applied <> 0, cell.n, 0),
        'unique_fails', sums.unique_fails + if(cell.fails = bit, cell.n, 0),
        'good_lost', sums.good_lost + if(cell.fails & (a.applied | bit) = bit, cell.n_good, 0),
        'toxic_lost', sums.toxic_lost + if(cell.fails & (a.applied | bit) = bit, cell.n_toxic, 0)))))
  FROM audit a
  JOIN {cells} c ON a.part = c.part
  LATERAL VIEW inline(transform(split({letters}, ''), (l, place) -> struct(l, shiftleft(1, place)))) f AS letter, bit
  WHERE a.applied & bit = 0
)
SELECT part, filter_order, steps FROM audit WHERE length(filter_order) = length({letters}) LIMIT ALL
"""

# The same figures document by document, as a test of the cells and the recursion.
FILTER_AUDIT_SQL = r"""
WITH docs AS (
  SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text,
    regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
  FROM documents),
firsts AS (SELECT text, min(doc_id) AS first_id FROM docs GROUP BY text),
marks AS (SELECT doc_id, max((quality = 1)::INT) AS good, max((toxic = 1)::INT) AS bad FROM labels GROUP BY doc_id),
failed AS (
  SELECT part, coalesce(good, 0) AS good, coalesce(bad, 0) AS bad,
    concat(CASE WHEN len(words) < 50 THEN 'A' END,
           CASE WHEN 100 * len(list_distinct(words)) < 65 * len(words) THEN 'B' END,
           CASE WHEN 100 * len(regexp_extract_all(text, '[A-Z]')) > 5 * length(text) THEN 'C' END,
           CASE WHEN regexp_matches(text, '[#$%&*|]') THEN 'D' END,
           CASE WHEN doc_id > first_id THEN 'E' END) AS fails
  FROM docs JOIN firsts USING (text) LEFT JOIN marks USING (doc_id)),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS l),
orders AS (
  SELECT concat(a.l, b.l, c.l, d.l, e.l) AS filter_order FROM letters a, letters b, letters c, letters d, letters e
  WHERE len(list_distinct([a.l, b.l, c.l, d.l, e.l])) = 5),
steps AS (SELECT filter_order, step, filter_order[step] AS letter, filter_order[1:step - 1] AS before
          FROM orders, range(1, 6) AS s(step)),
seen AS (
  SELECT part, filter_order, step::INT AS step, letter, fails, good, bad, contains(fails, letter) AS hit,
    len(translate(fails, before, '')) < len(fails) AS gone
  FROM failed, steps),
counted AS (
  SELECT part, filter_order, step, letter, count(*) FILTER (NOT hit AND NOT gone) AS kept,
    count(*) FILTER (hit AND NOT gone) AS removed, count(*) FILTER (hit AND gone) AS redundant,
    count(*) FILTER (fails = letter) AS unique_fails, count(*) FILTER (hit AND NOT gone AND good = 1) AS good_lost,
    count(*) FILTER (hit AND NOT gone AND bad = 1) AS toxic_lost
  FROM seen GROUP BY ALL)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley FROM counted
"""


def text_fails(text: Column) -> Column:
    """Bits of the filters A to D that a text fails."""
    words = F.array_remove(F.split(text, SPACE), "")
    capitals = F.char_length(F.regexp_replace(text, "[^A-Z]++", ""))
    failed = [F.size(words) < MIN_WORDS,
              F.size(F.array_distinct(words)) * 100 < F.size(words) * MIN_DISTINCT_PERCENT,
              capitals * 100 > F.char_length(text) * MAX_CAPITALS_PERCENT,
              text.rlike(r"[#$%&*|]")]
    bits = F.lit(0)
    for place, fails in enumerate(failed):
        bits = bits.bitwiseOR(F.when(fails, F.lit(1 << place)).otherwise(F.lit(0)))
    return bits


def mask_cells(df: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               part_col: str = "source") -> DataFrame:
    """``part`` and its ``cells``: the documents, good and toxic ones of each set of failed filters.

    ``labels`` has ``id_col``, ``quality`` and ``toxic``. Texts are read once; after that only
    their digests are shuffled. A text that very many documents share is reduced to its smallest
    id before the shuffle, and that id, not the text, brings the documents together again.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = df.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
                     text_fails(text).alias("fails"), F.unhex(F.sha2(text, 256)).alias("digest"))
    rows = Staging(df.sparkSession, "filter-audit").store(rows)
    firsts = rows.groupBy("digest").agg(F.min("id").alias("id")).withColumn("first", F.lit(True))
    marks = labels.groupBy(F.col(id_col).alias("id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    copy = F.col("id").isNotNull() & F.col("first").isNull()
    fails = F.col("fails").bitwiseOR(F.when(copy, F.lit(1 << 4)).otherwise(F.lit(0)))
    cells = (rows.join(firsts, ["id", "digest"], "left").join(marks, "id", "left")
             .groupBy("part", fails.alias("fails"))
             .agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("n_good"),
                  F.coalesce(F.sum("toxic"), F.lit(0)).alias("n_toxic")))
    return cells.groupBy("part").agg(F.array_sort(F.collect_list(F.struct("fails", "n", "n_good", "n_toxic"))).alias("cells"))


def audit_orders(cells: DataFrame, letters: str = LETTERS) -> DataFrame:
    """One row per part, order of filters and step, with the counts of that step's filter.

    ``shapley`` sums what a filter removes over all orders; divided by their number it is
    the filter's fair share of all removals.
    """
    spark = cells.sparkSession
    cells = Staging(spark, "filter-audit").store(cells)  # every level of the recursion reads it
    orders = spark.sql(ORDERS_SQL, cells=cells, letters=letters)
    steps = orders.select("part", "filter_order", F.posexplode("steps").alias("place", "counts")).select(
        "part", "filter_order", (F.col("place") + 1).alias("step"), "counts.*",
        F.substring("filter_order", F.col("place") + 1, F.lit(1)).alias("letter"))
    every_order = Window.partitionBy("part", "letter")
    return steps.withColumn("shapley", F.sum("removed").over(every_order)).drop("letter")


def audited_documents(spark: SparkSession, root: str) -> DataFrame:
    """How five filters of document texts interact, per source and order of filters."""
    cells = mask_cells(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    return audit_orders(cells)
