"""Tables replaced as a whole at each commit, with a commit log.

Each commit writes a complete new version into a folder of its own, then
appends one row (sequence number, label, folder) to a small log table. A
version counts only once its log row exists, so a job stopped between the
two steps redoes that commit and nothing is counted twice. Old versions are
left in place; nothing is deleted. Works on any file system Spark can write
to, since both steps are ordinary Spark writes.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

LOG_SCHEMA = "seq bigint, label string, path string"


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        """One writer at a time: the log is read once and then kept current
        by this object's own commits."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/_log"
        self._log: list | None = None

    def log(self) -> list:
        """Committed versions as (seq, label, path) rows, oldest first."""
        if self._log is None:
            try:
                rows = self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path).collect()
            except AnalysisException as error:
                if error.getCondition() != "PATH_NOT_FOUND":  # a log that can't be read isn't an empty one
                    raise
                rows = []
            self._log = sorted(rows, key=lambda r: r.seq)
        return self._log

    def labels(self) -> set[str]:
        return {r.label for r in self.log()}

    def latest(self):
        log = self.log()
        return log[-1] if log else None

    def read(self, path: str | None = None) -> DataFrame | None:
        last = self.latest()
        if path is None and last is None:
            return None
        return self.spark.read.parquet(path or last.path)

    def commit(self, df: DataFrame, label: str) -> str:
        last = self.latest()
        seq = (last.seq + 1) if last else 0
        path = f"{self.root}/v{seq:06d}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(path)
        entry = self.spark.range(1).select(
            F.lit(seq).cast("bigint").alias("seq"), F.lit(label).alias("label"), F.lit(path).alias("path")
        )
        entry.write.mode("append").parquet(self.log_path)
        self._log = self.log() + [Row(seq=seq, label=label, path=path)]
        return path

