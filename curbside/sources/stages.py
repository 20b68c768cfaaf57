"""Stage tables: the Parquet hand-over between jobs.

A stage is written once per input and read back by its declared schema, which
cuts the lineage of everything computed before it.  Stages live in a shared
folder: ``spark.curbside.stageDir`` when set, else a sub-folder of the
cluster's ``spark.checkpoint.dir``.  A stage folder holding Spark's
``_SUCCESS`` marker is complete, so a job that stopped half-way resumes from the
stages it already finished.
"""

from __future__ import annotations

import hashlib
import json
import tempfile
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbside import __version__

STAGE_DIR_CONF = "spark.curbside.stageDir"
# Set while several jobs of one run work on the same state of their input.
INPUT_STATE_CONF = "spark.curbside.inputState"
#: Tables whose files decide whether stored stages are still current.
INPUT_TABLES = ("violations", "geo_attributes", "geo_incoming")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    A cluster names a shared one in ``spark.checkpoint.dir``; only a local
    session without one gets a private scratch folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="curbside-ckpt-"))
    return sc.getCheckpointDir()


def stage_root(spark: SparkSession) -> str:
    """Folder under which stage tables are written.

    It follows the configured folders, not the session's own checkpoint folder
    (which Spark names anew each time), so a later session finds the same stages.
    """
    root = spark.conf.get(STAGE_DIR_CONF, None)
    if root:
        return root.rstrip("/")
    shared = spark.conf.get("spark.checkpoint.dir", None) or ensure_checkpoint_dir(spark)
    return shared.rstrip("/") + "/curbside-stages"


def input_fingerprint(spark: SparkSession, data_dir: str, tables: tuple[str, ...]) -> str:
    """Hash of the path, length and modification time of every file of the input tables."""
    only = f"{data_dir.rstrip('/')}/{{{','.join(tables)}}}.parquet"  # other tables in the folder are not listed
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(only)
    seen = files.agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("hash")
    ).first()
    return f"{seen['n']}-{(seen['hash'] or 0) & 0xFFFFFFFFFFFFFFFF:016x}"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file exists, asked through Spark's own file system layer."""
    try:
        spark.read.format("text").load(path)
        return True
    except AnalysisException:
        return False


def is_complete(spark: SparkSession, path: str) -> bool:
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def write_stage(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Overwrite one stage table."""
    df.write.mode("overwrite").format(fmt).save(path)


def read_stage(spark: SparkSession, path: str, schema: StructType, optional: bool = False) -> DataFrame:
    """Read a stage by declared schema; an absent optional stage is empty, a required one raises."""
    if not is_complete(spark, path):
        if optional:
            return spark.createDataFrame([], schema)
        raise FileNotFoundError(f"required stage table is missing: {path}")
    return spark.read.schema(schema).parquet(path)


def write_json_record(df: DataFrame, path: str) -> None:
    """Write a one-row record as a single JSON document, nulls written out."""
    df.coalesce(1).write.mode("overwrite").option("ignoreNullFields", False).json(path)


class StageStore:
    """Write-once stage tables for one state of an input folder, keyed by a run name.

    When the input's files or the library's version change, the key does too, and stages are built anew.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_input(cls, spark: SparkSession, data_dir: str, run: str | None = None) -> "StageStore":
        """Store of one session (default) or of a named, resumable run."""
        known = spark.conf.get(INPUT_STATE_CONF, None)
        state = __version__ + data_dir.rstrip("/") + (known or input_fingerprint(spark, data_dir, INPUT_TABLES))
        key = hashlib.sha1(state.encode()).hexdigest()[:16]
        run = run or ("app-" + spark.sparkContext.applicationId)
        return cls(spark, f"{stage_root(spark)}/{run}/{key}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def done(self, name: str) -> bool:
        return is_complete(self.spark, self.path(name))

    def table(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """The stage ``name``: read back if complete, else built, written and read back."""
        p = self.path(name)
        if not self.done(name):
            df = build()
            write_stage(df, p)
            schema = df.schema
        else:
            schema = None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(p)

    def marker(self, name: str, payload: dict) -> None:
        """Record a completed non-table step (one small JSON file)."""
        self.spark.createDataFrame([(json.dumps(payload),)], "value string").coalesce(1).write.mode(
            "overwrite"
        ).text(self.path(name))
