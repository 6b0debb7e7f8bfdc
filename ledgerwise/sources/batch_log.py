"""An append-only log of per-micro-batch results, written idempotently by batch id.

A streaming job's ``foreachBatch`` writes its batch's partial result to
``batch_id=N``. A replayed batch overwrites the same folder, so nothing is
counted twice; readers combine the committed folders. Compacting old batches
into one folder is left to the owner of the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_PREFIX = "batch_id="


class BatchLog:
    def __init__(self, spark: SparkSession, root: str, schema: StructType | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/{_PREFIX}{batch_id:012d}")

    def committed_paths(self) -> list[str]:
        root, fs = self._fs(self.root)
        if not fs.exists(root):
            return []
        paths = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(_PREFIX):
                marker, _ = self._fs(f"{status.getPath().toString()}/_SUCCESS")
                if fs.exists(marker):
                    paths.append(status.getPath().toString())
        return sorted(paths)

    def read(self) -> DataFrame:
        paths = self.committed_paths()
        if not paths:
            if self.schema is None:
                raise FileNotFoundError(f"no committed batches under {self.root}")
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.parquet(*paths)
