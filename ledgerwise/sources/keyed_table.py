"""A keyed table kept as numbered, immutable versions, for merges that can be rerun.

A merge writes only its own rows; files of earlier versions stay as they are. Readers take the rows
of all versions and settle them by the table's rule, such as "one winner per key". Every
``fold_every``-th version holds the whole table, so a reader never takes more versions than that.

A version is committed once Spark has written its success marker. Rerunning an interrupted merge
rewrites the same version from the same rows, so it gives the same table: merges are
idempotent per version number. Earlier versions stay for readers and audits; removing them is left
to the table's owner.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_PREFIX = "version="


class VersionedTable:
    """A table under ``root`` made of folders ``version=NNNNNNNNNN``.

    ``settle`` turns rows of several versions into the table's rows. Settling some rows first and
    the rest later must give what settling all of them at once gives.
    """

    def __init__(
        self, spark: SparkSession, root: str, settle: Callable[[DataFrame], DataFrame], fold_every: int = 16
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.settle = settle
        self.fold_every = fold_every

    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def path(self, version: int) -> str:
        return f"{self.root}/{_PREFIX}{version:010d}"

    def committed_versions(self) -> list[int]:
        root, fs = self._fs_path(self.root)
        if not fs.exists(root):
            return []
        versions = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(_PREFIX):
                marker, _ = self._fs_path(f"{status.getPath().toString()}/_SUCCESS")
                if fs.exists(marker):
                    versions.append(int(name[len(_PREFIX):]))
        return sorted(versions)

    def read(self, version: int | None = None) -> DataFrame | None:
        """The table after ``version``, by default the last one; None before the first merge."""
        versions = [v for v in self.committed_versions() if version is None or v <= version]
        whole = max((v for v in versions if v % self.fold_every == 0), default=0)
        paths = [self.path(v) for v in versions if v >= whole]
        if not paths:
            return None
        rows = self.spark.read.parquet(*paths)
        return rows if len(paths) == 1 else self.settle(rows)

    def merge(self, changes: DataFrame, version: int) -> None:
        """Write ``version``: the settled ``changes``, or with them the whole table when it is time to fold."""
        if version % self.fold_every == 0:
            before = self.read(version - 1)
            changes = changes if before is None else before.unionByName(changes)
        self.settle(changes).write.mode("overwrite").parquet(self.path(version))
