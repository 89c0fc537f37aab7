"""A table that grows by batches and is read as one version.

Every batch adds a folder of rows and then a manifest, which names the folders
that make up the table from then on.  Readers take the newest manifest, so they
see whole batches only, whatever is written meanwhile.  Rows of several folders
are settled by the table's own rule (e.g. the latest version of each patient).
Once more than `fan_in` folders are live, they are settled into one, so reading
never costs more than that.

A batch that runs again after a failure starts from the manifest it started from
before and replaces its own files.

Folders that none of the last `keep_versions` manifests names are removed by the
run that wrote them; `expired_folders` lists those of earlier runs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MANIFEST = T.StructType([T.StructField("folder", T.StringType()), T.StructField("version", T.LongType())])


class VersionedTable:
    """The table under `root`, whose rows follow `schema`.  `settle` takes rows
    of several batches and keeps those that count; it may run on its own result
    again."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: T.StructType,
        settle: Callable[[DataFrame], DataFrame],
        fan_in: int = 16,
        keep_versions: int = 3,
    ):
        self.spark, self.root, self.schema, self.settle = spark, root.rstrip("/"), schema, settle
        self.fan_in, self.keep_versions = fan_in, keep_versions
        self._written: list[str] = []

    def _manifests(self) -> DataFrame | None:
        path = f"{self.root}/manifests"
        return self.spark.read.schema(MANIFEST).parquet(path) if self._exists(path) else None

    def live_folders(self, below: int | None = None) -> list[str]:
        """Folders of the newest version, or of the newest below a number."""
        manifests = self._manifests()
        if manifests is None:
            return []
        if below is not None:
            manifests = manifests.filter(F.col("version") < below)
        newest = manifests.groupBy("version").agg(F.sort_array(F.collect_list("folder")).alias("folders"))
        found = newest.orderBy(F.desc("version")).first()
        return list(found.folders) if found else []

    def _path(self, folder: str) -> str:
        return f"{self.root}/data/{folder}"

    def _rows(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*map(self._path, folders))

    def read(self, below: int | None = None) -> DataFrame:
        """The settled rows of the newest version, or of the newest below a
        number."""
        folders = self.live_folders(below)
        return self._rows(folders) if len(folders) < 2 else self.settle(self._rows(folders))

    def add(self, rows: DataFrame, version: int) -> DataFrame:
        """Make `rows` part of the table as this version, which must be greater
        than all before (e.g. the number of a streaming batch).  Returns the
        rows as they were stored, settled among themselves."""
        live = self.live_folders(below=version) + [str(version)]
        self._write(self.settle(rows), str(version))
        if len(live) > self.fan_in:
            whole = f"{version}-whole"
            self._write(self.settle(self._rows(live)), whole)
            live = [whole]
        manifest = self.spark.createDataFrame([(folder,) for folder in live], "folder string").coalesce(1)
        manifest.write.mode("overwrite").parquet(f"{self.root}/manifests/version={version}")
        added = self._rows([str(version)])
        self._remove_own_expired()
        return added

    def _write(self, rows: DataFrame, folder: str) -> None:
        rows.select(self.schema.fieldNames()).write.mode("overwrite").parquet(self._path(folder))
        self._written = [f for f in self._written if f != folder] + [folder]

    def _on_storage(self, path: str):
        """The storage that holds a path, and the path as it knows it."""
        found = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return found.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), found

    def _exists(self, path: str) -> bool:
        storage, found = self._on_storage(path)
        return storage.exists(found)

    def expired_folders(self) -> list[str]:
        """Paths of data that none of the last `keep_versions` versions
        names."""
        return [self._path(folder) for folder in self._expired()]

    def _expired(self) -> list[str]:
        manifests = self._manifests()
        if manifests is None:
            return []
        versions = sorted(r.version for r in manifests.select("version").distinct().collect())
        kept = versions[-self.keep_versions :]
        named = {r.folder for r in manifests.filter(F.col("version").isin(kept)).collect()} | {str(kept[-1])}
        possible = [folder for v in versions for folder in (str(v), f"{v}-whole") if folder not in named]
        return [folder for folder in possible if self._exists(self._path(folder))]

    def _remove_own_expired(self) -> None:
        """Remove what this object wrote itself and nobody reads any more."""
        if len(self._written) <= 2 * self.keep_versions:
            return
        for folder in set(self._expired()) & set(self._written):
            storage, path = self._on_storage(self._path(folder))
            storage.delete(path, True)
            self._written.remove(folder)
