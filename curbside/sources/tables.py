"""Readers and writers for the raw export, the road lookup and stage tables.

Every reader declares its schema: nothing is inferred, and a column that an
older export lacks comes back as a typed null instead of breaking the job.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)
from pyspark.errors import AnalysisException

VIOLATION_COLUMNS = [
    ("id", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("location", StringType()),
    ("vehicle_number", StringType()),
    ("vehicle_type", StringType()),
    ("violation_type", StringType()),
    ("created_datetime", StringType()),
    ("validation_status", StringType()),
    ("junction_name", StringType()),
    ("police_station", StringType()),
    ("created_by_id", StringType()),
    ("closed_date", StringType()),
    ("center_count", DoubleType()),
    ("description", StringType()),
    ("closed_datetime", StringType()),
]
RECORD_PARTS = pa.schema(
    [("file", pa.string()), ("start", pa.int64()), ("begins", pa.bool_()), ("ends", pa.bool_()), ("text", pa.string())]
)
VIOLATIONS_SCHEMA = StructType([StructField(n, t, True) for n, t in VIOLATION_COLUMNS])

GEO_ATTRIBUTES_SCHEMA = StructType(
    [
        StructField("geo_key", StringType(), True),
        StructField("road_class", StringType(), True),
        StructField("nearby_poi_type", StringType(), True),
        StructField("poi_distance_m", DoubleType(), True),
    ]
)
GEO_INCOMING_SCHEMA = StructType(GEO_ATTRIBUTES_SCHEMA.fields + [StructField("fetched_at", TimestampType(), True)])


def table_path(data_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_violations(spark: SparkSession, path: str) -> DataFrame:
    """Raw violation export (Parquet) with the declared schema.

    A missing path raises; optional columns absent from the files read as nulls.
    """
    return spark.read.schema(VIOLATIONS_SCHEMA).parquet(path)


def _joined_lines(header: str):
    """Function for mapInArrow that joins the lines of a file's sections to records.

    A line break inside quotes belongs to the value, so a record ends where all quotes are closed.
    Records that cross the edge of a section come out in parts: ``begins`` and ``ends`` say what a part has.
    """
    ending = "\r" if header.endswith("\r") else ""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        section, held, begins, inside = None, [], True, False
        for batch in batches:
            out = []
            for *own, starts_inside, line in zip(*(column.to_pylist() for column in batch.columns)):
                if own != section:
                    if held:
                        out.append((*section, begins, False, "\n".join(held)))
                    section, held, begins, inside = own, [], not starts_inside, starts_inside
                    if own[1] == 0:
                        if line != header:
                            raise ValueError(f"the header of {own[0]} differs from that of the other files")
                        continue
                held.append(line)
                inside ^= line.count('"') % 2 == 1
                if not inside:
                    out.append((*section, begins, True, "\n".join(held).removesuffix(ending)))
                    held, begins = [], True
            yield pa.RecordBatch.from_pylist([dict(zip(RECORD_PARTS.names, row)) for row in out], RECORD_PARTS)
        if held:
            yield pa.RecordBatch.from_pylist([dict(zip(RECORD_PARTS.names, (*section, begins, False, "\n".join(held))))], RECORD_PARTS)

    return join


def _csv_records(lines: DataFrame, header: str) -> DataFrame:
    """(text) of every record but the headers, from (file, start, line); each section of a file is read by its own task."""
    quotes = F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))
    sections = lines.groupBy("file", "start").agg(F.sum(quotes).alias("quotes"))  # one small row for each section
    before = F.sum("quotes").over(Window.partitionBy("file").orderBy("start")) - F.col("quotes")
    sections = sections.select("file", "start", (before % 2 == 1).alias("starts_inside"))
    parts = lines.join(F.broadcast(sections), ["file", "start"]).select("file", "start", "starts_inside", "line")
    parts = parts.mapInArrow(_joined_lines(header), "file string, start long, begins boolean, ends boolean, text string")
    whole = F.col("begins") & F.col("ends")
    # At most two parts for each section; a part that begins a record comes last in its own.
    number = F.sum(F.col("begins").cast("int")).over(Window.partitionBy("file").orderBy("start", "begins"))
    cut = parts.where(~whole).withColumn("number", number).groupBy("file", "number")
    cut = cut.agg(F.array_sort(F.collect_list(F.struct("start", "begins", "text"))).alias("parts"))
    return parts.where(whole).select("text").union(cut.select(F.array_join("parts.text", "\n"))).where("text <> ''")


def read_violations_csv(spark: SparkSession, path: str) -> DataFrame:
    """The export as delivered: headed Latin-1 CSV, quotes escaped by doubling.

    Columns are matched by header name against the declared schema, values may
    span lines, and empty fields read as null.  Text such as 'NA' stays text.
    Many tasks share a large file, although its values may hold line breaks.
    """
    line = F.decode(F.col("value").cast("binary"), "ISO-8859-1").alias("line")
    place = F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start")
    lines = spark.read.option("lineSep", "\n").text(path).select(*place, line)
    first = lines.where("start = 0").first()
    if first is None:
        return spark.createDataFrame([], VIOLATIONS_SCHEMA)
    types = {name: kind.simpleString() for name, kind in VIOLATION_COLUMNS}
    names = next(csv.reader([first["line"].rstrip("\r")]))
    schema = ", ".join(f"`{name}` {types.get(name, 'string')}" for name in names)
    options = {"quote": '"', "escape": '"', "multiLine": "true", "lineSep": "\n", "mode": "FAILFAST"}
    raw = _csv_records(lines, first["line"]).select(F.from_csv("text", schema, options).alias("row")).select("row.*")
    cols = []
    for f in VIOLATIONS_SCHEMA.fields:
        c = F.col(f.name) if f.name in names else F.lit(None).cast(f.dataType)
        cols.append((F.when(c != "", c) if isinstance(f.dataType, StringType) else c).alias(f.name))
    return raw.select(*cols)


def write_violations_csv(df: DataFrame, path: str) -> None:
    """Write violations in the delivered CSV form: headed Latin-1 files, one for each task."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("encoding", "ISO-8859-1")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def format_e4(e4: F.Column) -> F.Column:
    """Print degrees*10,000 as the lookup writes them: no zero padding, '13.0' style."""
    a = F.abs(e4)
    frac = F.rtrim(F.lpad((a % 10000).cast("string"), 4, "0"), F.lit("0"))
    body = F.concat((a / 10000).cast("long").cast("string"), F.lit("."), F.when(frac == "", "0").otherwise(frac))
    return F.when(e4 < 0, F.concat(F.lit("-"), body)).otherwise(body)


def parse_e4(text: F.Column) -> F.Column:
    """Degrees text times 10,000, rounded to the nearest integer (exact decimal arithmetic)."""
    return F.round(text.try_cast("decimal(20,10)") * F.lit(10000), 0).cast("long")


def geo_key_columns(df: DataFrame) -> DataFrame:
    """Add integer coordinate keys lat_e4 / lon_e4 parsed from geo_key."""
    parts = F.split(F.col("geo_key"), "_")
    return df.withColumn("lat_e4", parse_e4(parts.getItem(0))).withColumn("lon_e4", parse_e4(parts.getItem(1)))


def read_optional(spark: SparkSession, path: str, schema: StructType, reader: str = "parquet", **options) -> DataFrame:
    """Read a table by declared schema; an absent path gives an empty typed table."""
    try:
        return getattr(spark.read.schema(schema), reader)(path, **options)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            return spark.createDataFrame([], schema)
        raise


def read_geo_attributes(spark: SparkSession, path: str) -> DataFrame:
    """Stored road lookup as integer-keyed rows; a missing lookup is an empty table."""
    geo = read_optional(spark, path, GEO_ATTRIBUTES_SCHEMA)
    return geo_key_columns(geo).select("lat_e4", "lon_e4", "road_class", "nearby_poi_type", "poi_distance_m")


def read_geo_incoming(spark: SparkSession, path: str) -> DataFrame:
    """Freshly fetched road attributes; a missing table is an empty table."""
    return read_optional(spark, path, GEO_INCOMING_SCHEMA)


def read_geo_json(spark: SparkSession, path: str) -> DataFrame:
    """The road lookup from one JSON document with a member for each coordinate key; empty if absent.

    The document is one JSON value, so one task parses it.
    """
    text = read_optional(spark, path, StructType().add("value", "string"), reader="text", wholetext=True)
    kind = "map<string, struct<road_class: string, nearby_poi_type: string, poi_distance_m: double>>"
    rows = text.select(F.explode(F.from_json("value", kind)).alias("geo_key", "v")).select("geo_key", "v.*")
    return geo_key_columns(rows).select("geo_key", "lat_e4", "lon_e4", "road_class", "nearby_poi_type", "poi_distance_m")
