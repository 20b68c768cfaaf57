"""The delivered CSV export: one large file is shared between tasks without losing a value."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from curbside.sources.tables import VIOLATION_COLUMNS, read_violations_csv, write_violations_csv

# Made-up values that are hard to cut: line breaks, quotes, commas and accents.
TEXTS = ["plain", 'say "x"\nand, more', '"', "\n\n", '",\n"', "café\tNA", None, "long\n" * 300, "a\r\nb"]


@pytest.fixture
def small_sections(spark):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    open_cost = spark.conf.get("spark.sql.files.openCostInBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8000")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    spark.conf.set("spark.sql.files.openCostInBytes", open_cost)


@pytest.mark.parametrize("files", [1, 3])
def test_tasks_share_a_file_with_line_breaks_in_values(spark, small_sections, tmp_path, files):
    rows = [
        tuple(float(i) if kind.simpleString() == "double" else f"r{i}" if name == "id" else TEXTS[(i + at) % len(TEXTS)] for at, (name, kind) in enumerate(VIOLATION_COLUMNS))
        for i in range(60)
    ]
    schema = ", ".join(f"{name} {kind.simpleString()}" for name, kind in VIOLATION_COLUMNS)
    want = spark.createDataFrame(rows, schema).coalesce(1).repartition(files)
    write_violations_csv(want, str(tmp_path / "csv"))
    got = read_violations_csv(spark, str(tmp_path / "csv"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(rows, key=str)
    assert got.where("id LIKE 'r%'").groupBy(F.spark_partition_id()).count().count() > 8


def test_columns_are_found_by_name(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes('description,id,latitude,extra\r\n"café, 1",7,1.5,x\r\n,8,,\r\n'.encode("latin-1"))
    got = read_violations_csv(spark, str(tmp_path / "a.csv")).select("id", "latitude", "description", "closed_date")
    assert sorted(map(tuple, got.collect())) == [("7", 1.5, "café, 1", None), ("8", None, None, None)]
