"""Reading landed CSV files: typed scans, strict scans, external tables, audits.

All jobs read the stored lines of landed files (``trip_file_lines``) and the list
of landed files with their headers (``landed_files``).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import DataType, StructField, StructType

from farebox import schemas
from farebox.functions.time_parts import month_list
from farebox.operators.joins import bounded_broadcast
from farebox.operators.ordinal import dense_ordinal
from farebox.session import run_folder, table_folder
from farebox.sinks.tables import read_back, replace_partitions
from farebox.sinks.versions import publish_table
from farebox.sources import csv_lines
from farebox.sources.tables import landed_files, taxi_zones, trip_file_lines

log = logging.getLogger(__name__)


def _schema(pairs: list[tuple[str, str]], prefix: list[StructField] | None = None) -> StructType:
    fields = list(prefix or [])
    for name, kind in pairs:
        fields.append(StructField(name, _spark_type(kind)))
    return StructType(fields)


def _spark_type(kind: str) -> DataType:
    return DataType.fromDDL(schemas.SPARK_TYPES[kind])


def parsed_csv(spark: SparkSession, root: str, taxi: str | None, columns, rules,
               file_names: list[str] | None = None) -> DataFrame:
    """Parse the lines of landed CSV files (all of a taxi, or the named ones)."""
    files = csv_lines.csv_files(landed_files(spark, root), taxi)
    lines = trip_file_lines(spark, root)
    if file_names is not None:
        files = files.where(F.col("file_name").isin(file_names))
        lines = lines.where(F.col("source_file").isin(file_names))
    else:
        lines = csv_lines.lines_of(lines, files)
    return csv_lines.parse_lines(lines, files, columns, rules)


QUARANTINE_SCHEMA = "source_file string, line_no bigint, reason string, line string, file string"


def write_quarantine(bad: DataFrame, path: str, file_names: list[str]) -> None:
    """Store the rejected lines of the loaded files; a reload replaces a file's own entries.

    Each file also gets one row without a line number, which says that it was
    checked. So the entries of an earlier load go even if no line is bad any more.
    """
    spark = bad.sparkSession
    checked = spark.createDataFrame([(n, None, None, None) for n in file_names],
                                    "source_file string, line_no bigint, reason string, line string")
    replace_partitions(bad.unionByName(checked).withColumn("file", F.col("source_file")), path, ["file"])


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The rejected lines of all files loaded so far."""
    stored = read_back(spark, path, StructType.fromDDL(QUARANTINE_SCHEMA))
    return stored.where(F.col("line_no").isNotNull()).drop("file")


# ---------------------------------------------------------------- scans

def csv_scan_typed(spark: SparkSession, root: str, taxi: str = "yellow") -> DataFrame:
    """All landed CSV files of ``taxi`` as typed rows, bound by header name.

    Null markers are honoured, integral decimals such as ``2.0`` read as integers,
    and blank, short, long or unparseable lines are left out.
    """
    cols = schemas.profile_kinds(taxi, "frame")
    parsed = parsed_csv(spark, root, taxi, cols, csv_lines.FRAME)
    return csv_lines.good_rows(parsed)


def csv_scan_strict(spark: SparkSession, root: str,
                    file_name: str = "green_tripdata_2019-06.csv") -> DataFrame:
    """One landed CSV file by position in row-profile types; any bad line fails the job.

    The whole file is checked before any row is returned, so a file with a bad line
    yields nothing, whatever part of it a caller asks for. The error names the first
    bad line. A file that never landed fails too.
    """
    files = landed_files(spark, root).where(F.col("file_name") == file_name)
    landed = files.limit(1).collect()
    if not landed:
        raise FileNotFoundError(f"{file_name} has not landed")
    taxi = landed[0]["taxi_type"]
    cols = schemas.profile_kinds(taxi, "row")
    parsed = parsed_csv(spark, root, taxi, cols, csv_lines.ROW, [file_name])
    bad = csv_lines.bad_rows(parsed).agg(F.min(F.struct("line_no", "reason")).alias("first")).first()["first"]
    if bad:
        raise ValueError(f"bad line in {file_name} at line {bad['line_no']}: {bad['reason']}")
    return csv_lines.good_rows(parsed).select("source_file", "line_no", *[c for c, _ in cols])


def external_csv_table(spark: SparkSession, root: str, taxi: str = "green",
                       view_name: str | None = None) -> DataFrame:
    """All landed CSV files of ``taxi`` as one warehouse-profile table, read in place.

    The table is a view over the stored lines, so nothing is copied. Surplus
    trailing fields are ignored; short or unparseable lines are left out and
    counted in the log.
    """
    cols = schemas.profile_kinds(taxi, "warehouse")
    parsed = parsed_csv(spark, root, taxi, cols, csv_lines.WAREHOUSE)
    table = csv_lines.good_rows(parsed)
    name = view_name or f"{taxi}_tripdata_external"
    table.createOrReplaceTempView(name)
    left_out = parsed.where(F.col("reason").isNotNull()).count()
    if left_out:
        log.warning("external table %s leaves out %d unreadable lines", name, left_out)
    return table


def csv_bad_lines_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every landed CSV line a strict row-profile load rejects, with its reason."""
    parsed = parsed_csv(spark, root, None, csv_lines.row_profile_union(), csv_lines.ROW)
    return csv_lines.bad_rows(parsed)


def csv_scan_inferred(spark: SparkSession, root: str, taxi: str = "yellow",
                      overrides: dict[str, str] | None = None) -> DataFrame:
    """All landed CSV files of ``taxi`` with column types inferred from every value.

    Columns are bound by header name; null markers count as null. A column is
    ``bigint`` if every non-null value is an integer (``2.0`` included), else
    ``double`` if every value is decimal text, else ``timestamp_ntz`` if every
    value is a valid ``yyyy-MM-dd HH:mm:ss`` time, else ``string``; a column with
    no value is ``string``. ``overrides`` fixes the type of named columns (as
    Spark type names); by default the pickup and drop-off times are read as
    times, an unparseable time becoming null. Inference is one aggregation over
    the lines, then one projection casts them; blank and wrong-length lines are
    left out.
    """
    if overrides is None:
        overrides = {c: "timestamp_ntz" for c in schemas.time_columns(taxi)}
    files = csv_lines.csv_files(landed_files(spark, root), taxi)
    headers = [r[0] for r in files.where(F.col("header_line").isNotNull())
               .select(csv_lines.strip_cr(F.col("header_line"))).distinct().collect()]
    names: list[str] = []
    for h in sorted(headers):
        for n in h.split(","):
            if n and n not in names:
                names.append(n)
    if not names:
        return spark.createDataFrame([], "source_file string, line_no bigint")
    texts = csv_lines.good_rows(parsed_csv(spark, root, taxi, [(n, schemas.TEXT) for n in names],
                                           csv_lines.FRAME))
    checks = {kind: (lambda v, k=kind: csv_lines.is_valid(k, v, csv_lines.FRAME))
              for kind in ("bigint", "double", "timestamp_ntz")}
    aggs = []
    for i, n in enumerate(names):
        v = F.col(n)
        aggs.append(F.count(v).alias(f"n{i}"))
        for t, ok in checks.items():
            aggs.append(F.count(F.when(v.isNotNull() & ~ok(v), 1)).alias(f"{t}{i}"))
    stats = texts.agg(*aggs).first()
    typed = []
    for i, n in enumerate(names):
        if n in overrides:
            kind = overrides[n]
        elif stats[f"n{i}"] == 0:
            kind = "string"
        else:
            kind = next((t for t in checks if stats[f"{t}{i}"] == 0), "string")
        v = F.col(n)
        if kind == "bigint":
            value = F.substring_index(v, ".", 1).try_cast("bigint")
        elif kind == "string":
            value = v
        else:
            value = v.try_cast(kind)
        typed.append(value.alias(n))
    return texts.select("source_file", "line_no", *typed)


# ---------------------------------------------------------------- ordinals and audits

def row_ordinal_per_file(spark: SparkSession, root: str) -> DataFrame:
    """Number the non-blank lines of each landed file 0, 1, 2... in line order."""
    lines = trip_file_lines(spark, root)
    non_blank = lines.where(csv_lines.strip_cr(F.col("line")) != "").select("source_file", "line_no")
    return dense_ordinal(non_blank, "source_file", ["line_no"], "row_index")


def landing_audit(spark: SparkSession, root: str, taxis: tuple[str, ...] = ("yellow", "green"),
                  first: str = "2019-01", last: str = "2019-06") -> DataFrame:
    """Per expected monthly CSV file: landed or not, when, line count and byte size.

    Bytes are the UTF-8 length of the header and every stored line plus one
    newline each, i.e. the uncompressed file size.
    """
    expected = spark.createDataFrame(
        [(f"{t}_tripdata_{p}.csv", t, p) for t in taxis for p in month_list(first, last)],
        "file_name string, taxi_type string, period string")
    files = landed_files(spark, root).select(F.col("file_name").alias("_name"), "landed_at", "header_line")
    per_file = (trip_file_lines(spark, root)
                .groupBy("source_file")
                .agg(F.count(F.lit(1)).alias("_lines"),
                     F.sum(F.octet_length("line") + 1).alias("_bytes")))
    audit = (expected.join(bounded_broadcast(files), expected["file_name"] == F.col("_name"), "left")
                     .join(per_file, expected["file_name"] == per_file["source_file"], "left"))
    present = F.col("_name").isNotNull()
    header_bytes = F.coalesce(F.octet_length("header_line") + 1, F.lit(0))
    return audit.select(
        "file_name", "taxi_type", "period", present.alias("present"), "landed_at",
        F.when(present, F.coalesce(F.col("_lines"), F.lit(0))).cast("long").alias("line_count"),
        F.when(present, header_bytes + F.coalesce(F.col("_bytes"), F.lit(0))).cast("long").alias("byte_count"))


# ---------------------------------------------------------------- replacing loads

def ingest_trip_csv_replace(spark: SparkSession, root: str, month: str = "2019-01",
                            taxi: str = "yellow", table_path: str | None = None) -> DataFrame:
    """Load one monthly CSV file into a trip table typed by column name, replacing it.

    Rows carry ``index``, their 0-based position among the file's loaded rows in
    line order. Bad lines go to a quarantine table with file, line and reason.
    """
    folder = run_folder(spark, "ingest_trip_csv")
    path = table_path or table_folder(spark, f"{taxi}_trip_csv")
    file_name = f"{taxi}_tripdata_{month}.csv"
    cols = schemas.profile_kinds(taxi, "frame")
    parsed = parsed_csv(spark, root, taxi, cols, csv_lines.FRAME, [file_name])
    write_quarantine(csv_lines.bad_rows(parsed), f"{folder}/quarantine", [file_name])
    good = csv_lines.good_rows(parsed)
    indexed = dense_ordinal(good, "source_file", ["line_no"], "index")
    return publish_table(indexed.select("index", *[c for c, _ in cols]), path)


def ingest_zone_lookup(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """Copy the zone lookup into a zone table, replacing it, with no index column."""
    path = table_path or table_folder(spark, "zone_lookup")
    return publish_table(taxi_zones(spark, root), path)


# ---------------------------------------------------------------- the same answers in SQL (DuckDB), for tests

ROW_ORDINAL_PER_FILE_SQL = r"""
SELECT source_file, line_no,
       row_number() OVER (PARTITION BY source_file ORDER BY line_no) - 1 AS row_index
FROM trip_file_lines WHERE regexp_replace(line, '\r$', '') <> ''
"""

LANDING_AUDIT_SQL = """
WITH expected AS (
  SELECT t.taxi || '_tripdata_' || m.period || '.csv' AS file_name, t.taxi AS taxi_type, m.period
  FROM (VALUES ('yellow'), ('green')) t(taxi),
       (VALUES ('2019-01'), ('2019-02'), ('2019-03'), ('2019-04'), ('2019-05'), ('2019-06')) m(period)),
lines AS (
  SELECT source_file, count(*) AS n, sum(octet_length(encode(line)) + 1) AS bytes
  FROM trip_file_lines GROUP BY source_file)
SELECT e.file_name, e.taxi_type, e.period, f.file_name IS NOT NULL AS present, f.landed_at,
       CASE WHEN f.file_name IS NOT NULL THEN coalesce(l.n, 0) END AS line_count,
       CAST(CASE WHEN f.file_name IS NOT NULL THEN coalesce(octet_length(encode(f.header_line)) + 1, 0)
                 + coalesce(l.bytes, 0) END AS BIGINT) AS byte_count
FROM expected e LEFT JOIN landed_files f ON f.file_name = e.file_name
LEFT JOIN lines l ON l.source_file = e.file_name
"""

_INT_COLUMNS = "('passenger_count', 'payment_type', 'trip_type')"
_DECIMAL_COLUMNS = ("('trip_distance', 'fare_amount', 'extra', 'mta_tax', 'tip_amount', 'tolls_amount', "
                    "'ehail_fee', 'improvement_surcharge', 'total_amount', 'congestion_surcharge')")
_TIME_COLUMNS = ("('tpep_pickup_datetime', 'tpep_dropoff_datetime', 'lpep_pickup_datetime', "
                 "'lpep_dropoff_datetime')")

CSV_BAD_LINES_QUARANTINE_SQL = rf"""
WITH files AS (
  SELECT file_name, string_split(regexp_replace(header_line, '\r$', ''), ',') AS hdr
  FROM landed_files WHERE file_format = 'csv'),
lines AS (
  SELECT t.source_file, t.line_no, t.line, regexp_replace(t.line, '\r$', '') AS clean, f.hdr
  FROM trip_file_lines t JOIN files f ON f.file_name = t.source_file),
classified AS (
  SELECT *, CASE
    WHEN clean = '' THEN 'blank'
    WHEN hdr IS NULL OR len(string_split(clean, ',')) <> len(hdr) THEN 'field_count'
    WHEN list_bool_or(list_transform(range(1, len(hdr) + 1), lambda i: CASE
        WHEN string_split(clean, ',')[i] = '' THEN false
        WHEN hdr[i] IN {_INT_COLUMNS} THEN NOT coalesce(
          regexp_full_match(string_split(clean, ',')[i], '[+-]?[0-9]+')
          AND TRY_CAST(string_split(clean, ',')[i] AS INTEGER) IS NOT NULL, false)
        WHEN hdr[i] IN {_DECIMAL_COLUMNS} THEN NOT coalesce(
          regexp_full_match(string_split(clean, ',')[i], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
          AND TRY_CAST(string_split(clean, ',')[i] AS DOUBLE) IS NOT NULL, false)
        WHEN hdr[i] IN {_TIME_COLUMNS} THEN NOT coalesce(
          regexp_full_match(string_split(clean, ',')[i], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
          AND TRY_CAST(string_split(clean, ',')[i] AS TIMESTAMP) IS NOT NULL, false)
        ELSE false END)) THEN 'bad_value'
    END AS reason
  FROM lines)
SELECT source_file, line_no, reason, line FROM classified WHERE reason IS NOT NULL
"""


def parse_sql(taxi: str, profile: str, files_where: str = "TRUE") -> str:
    """DuckDB statement of the line rules: loadable lines of ``taxi`` files as typed rows.

    ``profile`` is ``frame``, ``row`` or ``warehouse``; ``files_where`` narrows the
    landed files (a condition on ``landed_files``). Output: ``source_file``,
    ``line_no`` and the profile's columns in file order.
    """
    frame = profile == "frame"
    markers = "('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan')" if frame else "('')"
    int_form = r"'[+-]?[0-9]+(\.0*)?'" if frame else "'[+-]?[0-9]+'"
    int_text = r"regexp_replace({v}, '\.0*$', '')" if frame else "{v}"
    decimal_form = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'"
    forms = {
        schemas.INT: (int_form, f"TRY_CAST({int_text} AS INTEGER)"),
        schemas.LONG: (int_form, f"TRY_CAST({int_text} AS BIGINT)"),
        schemas.DOUBLE: (decimal_form, "TRY_CAST({v} AS DOUBLE)"),
        schemas.DECIMAL: (decimal_form, "TRY_CAST({v} AS DECIMAL(38,9))"),
        schemas.TIME: ("'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'", "TRY_CAST({v} AS TIMESTAMP)"),
    }
    cols = schemas.profile_kinds(taxi, profile)
    raws, values, oks = [], [], []
    for i, (name, kind) in enumerate(cols):
        raws.append(f"CASE WHEN list_position(hdr, '{name}') BETWEEN 1 AND len(fs) "
                    f"THEN fs[list_position(hdr, '{name}')] END AS r{i}")
        v = f"(CASE WHEN r{i} IN {markers} THEN NULL ELSE r{i} END)"
        if kind == schemas.TEXT:
            values.append(f"{v} AS {name}")
            continue
        pattern, cast = forms[kind]
        ok = f"(regexp_full_match({v}, {pattern}) AND {cast.format(v=v)} IS NOT NULL)"
        values.append(f"CASE WHEN {ok} THEN {cast.format(v=v)} END AS {name}")
        oks.append(f"({v} IS NULL OR coalesce({ok}, false))")
    count_ok = "len(fs) >= len(hdr)" if profile == "warehouse" else "len(fs) = len(hdr)"
    return f"""
WITH files AS (
  SELECT file_name, string_split(regexp_replace(header_line, '\\r$', ''), ',') AS hdr
  FROM landed_files WHERE file_format = 'csv' AND taxi_type = '{taxi}' AND header_line IS NOT NULL
    AND ({files_where})),
lines AS (
  SELECT t.source_file, t.line_no, regexp_replace(t.line, '\\r$', '') AS clean, f.hdr,
         string_split(regexp_replace(t.line, '\\r$', ''), ',') AS fs
  FROM trip_file_lines t JOIN files f ON f.file_name = t.source_file),
raw AS (SELECT source_file, line_no, clean, hdr, fs, {", ".join(raws)} FROM lines)
SELECT source_file, line_no, {", ".join(values)}
FROM raw WHERE clean <> '' AND {count_ok} AND {" AND ".join(oks)}
"""


CSV_SCAN_TYPED_SQL = parse_sql("yellow", "frame")

EXTERNAL_CSV_TABLE_SQL = parse_sql("green", "warehouse")

CSV_SCAN_STRICT_SQL = parse_sql("green", "row", "file_name = 'green_tripdata_2019-06.csv'")

INGEST_TRIP_CSV_REPLACE_SQL = f"""
SELECT row_number() OVER (ORDER BY line_no) - 1 AS index,
       * EXCLUDE (source_file, line_no)
FROM ({parse_sql("yellow", "frame", "file_name = 'yellow_tripdata_2019-01.csv'")})
"""

INGEST_ZONE_LOOKUP_SQL = "SELECT LocationID, Borough, Zone, service_zone FROM taxi_zones"
