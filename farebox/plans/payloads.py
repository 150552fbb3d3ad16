"""Stored API responses: product listings and container-registry statistics."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from farebox.session import run_folder
from farebox.sources.payloads import explode_records, field_or_default, json_object, unreadable
from farebox.sources.tables import read_table

log = logging.getLogger(__name__)

NOT_AVAILABLE = "Not available"


def product_records(spark: SparkSession, root: str, default_brand: str = "N/A") -> DataFrame:
    """One row per product of every valid payload, repeated fetches included.

    An absent brand becomes ``default_brand``; a JSON null brand stays null. The
    price is a double, null when absent or null.
    """
    return product_rows(read_table(spark, root, "product_payloads"), default_brand)


def product_rows(payloads: DataFrame, default_brand: str = "N/A") -> DataFrame:
    """Product rows of a DataFrame of payloads (``payload_id``, ``body``)."""
    records = explode_records(payloads, "body", "products", ["payload_id"])
    return records.select(
        "payload_id", F.col("position").cast("int").alias("position"),
        field_or_default(F.col("record"), "brand", default_brand).alias("brand"),
        F.col("record")["price"].try_cast("double").alias("price"))


def project_records(records: DataFrame, keys: list[str], defaults: dict[str, str | None]) -> DataFrame:
    """Keep ``keys`` of each map ``record``; an absent key takes its default."""
    return records.select(*[field_or_default(F.col("record"), k, defaults.get(k)).alias(k) for k in keys])


def product_brand_prices(spark: SparkSession, root: str, keys: tuple[str, ...] = ("brand", "price"),
                         defaults: dict[str, str | None] | None = None,
                         json_path: str | None = None) -> DataFrame:
    """Write the chosen keys of every product as JSON, then average price per brand.

    The JSON keeps null values. The average is the exact decimal mean of the
    group's non-null prices, rounded half away from zero to 2 places; the
    ``"N/A"`` group (absent brand) and the null group stay separate.
    """
    defaults = {"brand": "N/A", "price": None} if defaults is None else defaults
    payloads = read_table(spark, root, "product_payloads")
    bad = payloads.where(unreadable(payloads, "body", "products")).count()
    if bad:
        log.warning("%d product payloads are not valid JSON with a products array", bad)
    records = explode_records(payloads, "body", "products", ["payload_id"])
    projected = project_records(records, list(keys), defaults)
    if "price" in keys:
        projected = projected.withColumn("price", F.col("price").try_cast("double"))
    path = json_path or f"{run_folder(spark, 'product_records')}/records"
    projected.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
    written = spark.read.schema(projected.schema).json(path)
    price = written["price"].try_cast("decimal(38,9)")
    mean = F.try_divide(F.sum(price), F.count(price).cast("decimal(38,0)"))
    return (written.groupBy("brand").agg(F.round(mean, 2).cast("double").alias("avg_price"))
                   .orderBy(F.col("avg_price").desc_nulls_last(), F.col("brand").asc_nulls_last()))


def product_records_inferred(spark: SparkSession, root: str, json_path: str | None = None) -> DataFrame:
    """Product payload bodies read as JSON documents with types inferred from the data.

    Each stored body becomes one JSON line ``{"payload_id": ..., "body": ...}``
    (line breaks between tokens removed), and Spark's JSON reader infers one
    schema over all of them. One row per product of every readable body, with
    every key any product carries; bodies that are not valid JSON are dropped.
    """
    payloads = read_table(spark, root, "product_payloads")
    payloads = payloads.where(~unreadable(payloads, "body", "products"))
    lines = payloads.select(F.concat(F.lit('{"payload_id": '), F.col("payload_id").cast("string"),
                                     F.lit(', "body": '), F.regexp_replace("body", r"[\r\n]+", " "),
                                     F.lit("}")).alias("value"))
    path = json_path or f"{run_folder(spark, 'product_documents')}/documents"
    lines.write.mode("overwrite").text(path)
    docs = spark.read.option("mode", "DROPMALFORMED").json(path)
    if "body" not in docs.columns or "products" not in docs.schema["body"].dataType.names:
        return spark.createDataFrame([], "payload_id bigint, position int")
    rows = docs.select("payload_id", F.posexplode("body.products").alias("position", "product"))
    return rows.select("payload_id", F.col("position").cast("int").alias("position"), "product.*")


def _versions(sightings: DataFrame, keys: list[str]) -> DataFrame:
    """Successive sightings with one brand and price as one row; ``version`` counts them within ``keys``."""
    order = Window.partitionBy(*keys).orderBy("seen")
    same = (F.lag("seen").over(order).isNotNull() & F.col("brand").eqNullSafe(F.lag("brand").over(order))
            & F.col("price").eqNullSafe(F.lag("price").over(order)))
    numbered = sightings.withColumn("same", same).withColumn("version", F.sum(F.when(F.col("same"), 0).otherwise(1)).over(order))
    return numbered.groupBy(*keys, "version", "brand", "price").agg(
        F.min("seen").alias("seen"), F.sum("sightings").alias("sightings"))


def product_price_history(spark: SparkSession, root: str, default_brand: str = "N/A") -> DataFrame:
    """Every brand and price that a product was listed with, and from when until when.

    Products are told apart by their id; those whose id is not a JSON integer are left out. A
    price that returns after a change is a new version. Each day's sightings of a product are
    merged first, so that one seen in very many payloads is not sorted by a single task.
    """
    payloads = read_table(spark, root, "product_payloads")
    elements = F.expr("try_variant_get(try_parse_json(body), '$.products', 'array<variant>')")
    ids = F.transform(elements, lambda e: F.try_variant_get(e, "$.id", "variant"))
    records = explode_records(payloads.withColumn("ids", ids), "body", "products", ["payload_id", "fetched_at", "ids"])
    product = F.get("ids", F.col("position"))
    sightings = records.where(F.schema_of_variant(product) == "BIGINT").select(
        F.try_variant_get(product, "$", "bigint").alias("product_id"), F.to_date("fetched_at").alias("day"),
        field_or_default(F.col("record"), "brand", default_brand).alias("brand"), F.col("record")["price"].try_cast("double").alias("price"),
        F.struct("fetched_at", "payload_id", "position").alias("seen"), F.lit(1).cast("long").alias("sightings"))
    history = _versions(_versions(sightings, ["product_id", "day"]).drop("version"), ["product_id"])
    start = F.col("seen.fetched_at")
    return history.select("product_id", F.col("version").cast("int").alias("version"), "brand", "price", start.alias("valid_from"),
                          F.lead(start).over(Window.partitionBy("product_id").orderBy("version")).alias("valid_to"), "sightings")


def registry_pull_counts(spark: SparkSession, root: str) -> DataFrame:
    """Each stored registry response's pull count, or ``'Not available'``."""
    return pull_counts(read_table(spark, root, "registry_payloads"))


def pull_counts(payloads: DataFrame) -> DataFrame:
    """Pull counts of a DataFrame of registry responses."""
    obj = json_object(F.col("body"))
    has_key = obj.isNotNull() & F.map_contains_key(obj, F.lit("pull_count"))
    downloads = F.when(has_key, obj["pull_count"]).otherwise(F.lit(NOT_AVAILABLE))
    return payloads.select("payload_id", "image_name", "status_code", downloads.alias("downloads"))


# ---------------------------------------------------------------- the same answers in SQL (DuckDB), for tests

REGISTRY_PULL_COUNTS_SQL = """
SELECT payload_id, image_name, status_code,
       CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
                 AND json_exists(body, '$.pull_count')
            THEN json_extract_string(body, '$.pull_count') ELSE 'Not available' END AS downloads
FROM registry_payloads
"""


# ---------------------------------------------------------------- the same answers in SQL (DuckDB), for tests

PRODUCT_RECORDS_SQL = """
WITH valid AS (
  SELECT payload_id, CAST(json_extract(body, '$.products') AS JSON[]) AS products
  FROM product_payloads
  WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.products') = 'ARRAY'),
items AS (
  SELECT payload_id, generate_subscripts(products, 1) - 1 AS position, unnest(products) AS p FROM valid)
SELECT payload_id, CAST(position AS INTEGER) AS position,
       CASE WHEN json_exists(p, '$.brand') THEN json_extract_string(p, '$.brand') ELSE 'N/A' END AS brand,
       TRY_CAST(json_extract_string(p, '$.price') AS DOUBLE) AS price
FROM items
"""

PRODUCT_PRICE_HISTORY_SQL = f"""
WITH records AS ({PRODUCT_RECORDS_SQL}),
seen AS (
  SELECT r.*, p.fetched_at, json_extract(p.body, '$.products[' || r.position || '].id') AS id
  FROM records r JOIN product_payloads p USING (payload_id)),
sightings AS (
  SELECT CAST(id AS BIGINT) AS product_id, *, row_number() OVER (PARTITION BY CAST(id AS BIGINT) ORDER BY fetched_at, payload_id, position) AS n
  FROM seen WHERE json_type(id) IN ('BIGINT', 'UBIGINT')),
changes AS (
  SELECT s.*, CASE WHEN b.n IS NOT NULL AND s.brand IS NOT DISTINCT FROM b.brand AND s.price IS NOT DISTINCT FROM b.price
                   THEN 0 ELSE 1 END AS changed
  FROM sightings s LEFT JOIN sightings b ON b.product_id = s.product_id AND b.n = s.n - 1),
numbered AS (SELECT *, sum(changed) OVER (PARTITION BY product_id ORDER BY n) AS version FROM changes)
SELECT product_id, CAST(version AS INTEGER) AS version, brand, price,
       min(fetched_at) AS valid_from, lead(min(fetched_at)) OVER (PARTITION BY product_id ORDER BY version) AS valid_to, count(*) AS sightings
FROM numbered GROUP BY product_id, version, brand, price
"""

PRODUCT_BRAND_PRICES_SQL = f"""
SELECT brand, CAST(round(sum(CAST(price AS DECIMAL(38,9))) / count(price), 2) AS DOUBLE) AS avg_price
FROM ({PRODUCT_RECORDS_SQL}) GROUP BY brand ORDER BY avg_price DESC NULLS LAST
"""
