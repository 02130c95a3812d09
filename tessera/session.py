"""Session settings and shared storage locations.

Jobs that cut lineage or store intermediate tables write below the folder the
cluster names in ``spark.checkpoint.dir``. That folder must be on shared
storage on a cluster; only a local-mode session without a setting falls back
to a private temporary folder.
"""

from __future__ import annotations

import os
import pathlib
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

# Settings that suit every job here: adaptive execution re-plans joins and
# partition counts from runtime sizes and splits skewed join partitions. The
# web UI is off for batch runs; pass {"spark.ui.enabled": "true"} to get it.
RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "tessera", conf: dict | None = None) -> SparkSession:
    """Create (or get) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ship_package(spark)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Send this package to the Python workers, where it needn't be installed."""
    package = pathlib.Path(__file__).resolve().parent
    if not package.is_dir():  # it came in an archive that the session already has
        return
    archive = pathlib.Path(tempfile.mkdtemp(prefix="tessera-")) / f"{package.name}.zip"
    with zipfile.ZipFile(archive, "w") as out:
        for file in sorted(package.rglob("*.py")):
            out.write(file, file.relative_to(package.parent))
    spark.sparkContext.addPyFile(str(archive))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stored intermediate tables.

    Read from ``spark.checkpoint.dir``, or from the checkpoint folder already
    set on the context. A local-mode session with neither gets a fresh
    temporary folder; any other session must name one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if not root and current:
        root = os.path.dirname(current.rstrip("/"))
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        root = tempfile.mkdtemp(prefix="tessera-")
    if current is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no other run uses, below the checkpoint root."""
    return f"{checkpoint_root(spark).rstrip('/')}/tessera/{job}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and return it.

    Survives the loss of executors, unlike a local checkpoint or a cache.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"
