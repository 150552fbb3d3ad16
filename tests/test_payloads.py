"""JSON payload parsing on made-up API responses."""

import datetime as dt

from pyspark.sql import functions as F

from farebox.plans.payloads import NOT_AVAILABLE, product_price_history, product_rows, pull_counts

# Made-up product listing responses: absent, null, upper-case and padded brands,
# integer and missing prices, an empty list, a cut-off body and a missing array.
PRODUCTS = [
    (1, '{"products": [{"brand": "Acme", "price": 12}, {"price": 1.5}, {"brand": null, "price": null}],'
        ' "total": 3}'),
    (2, '{\n  "products": [\n    {"brand": " ACME", "price": 2.25}\n  ]\n}'),
    (3, '{"products": []}'),
    (4, '{"products": [{"brand": "Acme", "pri'),
    (5, '{"total": 0}'),
    (6, None),
]

# Made-up registry responses: a count, a null count, no count, an error and a cut-off body.
REGISTRY = [
    (1, "a/b", 200, '{"name": "b", "pull_count": 297442034}'),
    (2, "a/b", 200, '{"name": "b", "pull_count": null}'),
    (3, "a/c", 200, '{"name": "c"}'),
    (4, "a/c", 404, '{"message": "not found"}'),
    (5, "a/c", 503, None),
    (6, "a/b", 200, '{"name": "b", "pull_co'),
]


def test_product_rows_keep_absent_and_null_apart(spark):
    df = spark.createDataFrame(PRODUCTS, "payload_id bigint, body string")
    rows = {(r["payload_id"], r["position"]): (r["brand"], r["price"]) for r in product_rows(df).collect()}
    assert rows == {(1, 0): ("Acme", 12.0), (1, 1): ("N/A", 1.5), (1, 2): (None, None),
                    (2, 0): (" ACME", 2.25)}


def test_pull_counts(spark):
    df = spark.createDataFrame([(i, n, s, b, dt.datetime(2019, 1, 1)) for i, n, s, b in REGISTRY],
                               "payload_id bigint, image_name string, status_code int, body string, "
                               "fetched_at timestamp_ntz")
    got = {r["payload_id"]: r["downloads"] for r in pull_counts(df).collect()}
    assert got == {1: "297442034", 2: None, 3: NOT_AVAILABLE, 4: NOT_AVAILABLE, 5: NOT_AVAILABLE,
                   6: NOT_AVAILABLE}


def test_brand_prices_round_half_away_from_zero(spark, sf001):
    from farebox.plans.payloads import product_brand_prices, product_records
    got = {r["brand"]: r["avg_price"] for r in product_brand_prices(spark, sf001).collect()}
    records = product_records(spark, sf001).collect()
    from decimal import ROUND_HALF_UP, Decimal
    sums: dict = {}
    for r in records:
        if r["price"] is not None:
            total, n = sums.get(r["brand"], (Decimal(0), 0))
            sums[r["brand"]] = (total + Decimal(repr(r["price"])), n + 1)
    for brand, (total, n) in sums.items():
        want = float((total / n).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
        assert got[brand] == want
    assert set(got) == {r["brand"] for r in records}


def test_bodies_that_are_not_json_give_no_records(spark):
    # Bodies made up for the test: single quotes, text after the object, and a good one.
    from farebox.sources.payloads import explode_records, json_object
    df = spark.createDataFrame([(1, "{'products': [{'price': 1}]}"), (2, '{"products": [{"price": 1}]} tail'),
                                (3, '{"products": [{"price": 1}]}\n')], "id long, body string")
    assert [r["id"] for r in explode_records(df, "body", "products", ["id"]).collect()] == [3]
    assert [r["id"] for r in df.where(json_object(F.col("body")).isNotNull()).collect()] == [3]


def test_text_around_an_object_makes_a_body_invalid(spark):
    # Made-up broken responses: text, another object or a bracket after the object, and no object at all.
    bodies = ['{"pull_count": 5} \n', '{"pull_count": 5} garbage }', '{"pull_count": 5}{"pull_count": 6}', '{"pull_count": 5}, {"a": 1}',
              '{"pull_count": 5}}', '{"pull_count": 5}]', '', '5', '[{"pull_count": 5}]', '{"pull_count": {"a": 1}}', 'null']
    df = spark.createDataFrame([(i, "a/b", 200, b) for i, b in enumerate(bodies)],
                               "payload_id bigint, image_name string, status_code int, body string")
    got = {r["payload_id"]: r["downloads"] for r in pull_counts(df).collect()}
    assert got == {**dict.fromkeys(range(len(bodies)), NOT_AVAILABLE), 0: "5", 9: '{"a":1}'}
    lists = [b.replace('"pull_count": 5', '"products": [{"price": 5}]') for b in bodies[:7]]
    df = spark.createDataFrame(list(enumerate(lists)), "payload_id bigint, body string")
    assert [(r["payload_id"], r["price"]) for r in product_rows(df).collect()] == [(0, 5.0)]


def test_price_history_by_hand(spark, tmp_path):
    # Bodies made up for this test.
    bodies = ['{"id": 1, "brand": "A", "price": 5}, {"id": "1", "price": 9}, {"id": 1.5, "price": 9}, {"price": 9}',
              '{"id": 1, "brand": "A", "price": 5.0}', '{"id": 1, "brand": "A", "price": 6}, {"id": null}', '{"id": 1, "brand": "A", "price": 5}']
    rows = [(n, f'{{"products": [{body}]}}', f"2024-01-0{1 + n // 2} 0{n}:00:00") for n, body in enumerate(bodies)]
    rows += [(9, '{"products": [{"id": 1', "2024-01-09 00:00:00"), (10, None, "2024-01-09 00:00:00")]
    table = spark.createDataFrame(rows, "payload_id long, body string, at string").selectExpr("payload_id", "CAST(at AS timestamp_ntz) AS fetched_at", "body")
    table.write.parquet(f"{tmp_path}/product_payloads.parquet")
    got = product_price_history(spark, str(tmp_path)).orderBy("version").collect()
    assert [(r["product_id"], r["version"], r["price"], r["valid_from"].hour, r["valid_to"] and r["valid_to"].hour, r["sightings"]) for r in got] == [
        (1, 1, 5.0, 0, 2, 2), (1, 2, 6.0, 2, 3, 1), (1, 3, 5.0, 3, None, 1)]
