"""Numbered versions of a fitted model, with an index of those that are kept."""

from __future__ import annotations

from pyspark.ml import Model
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import SparkSession

KEPT = 5


class ModelVersions:
    """Saved versions of one model under ``folder``, numbered from 1.

    The ``index`` names the kept versions, the latest last. It is replaced after a version is complete,
    so a reader never finds half a model, and a fit that fails leaves the index as it was. Versions that
    drop out of the index are deleted if this object saved them; older ones are left where they are.
    One writer at a time is assumed.
    """

    def __init__(self, spark: SparkSession, folder: str, kept: int = KEPT):
        self.spark, self.folder, self.kept = spark, folder.rstrip("/"), kept
        self._saved: set[int] = set()

    def path(self, version: int) -> str:
        return f"{self.folder}/{self._name(version)}"

    @staticmethod
    def _name(version: int) -> str:
        return f"version-{version:05d}"

    def versions(self) -> list[int]:
        """The kept versions, oldest first."""
        path, fs = self._file("index")
        if not fs.exists(path):
            return []
        return [int(r.value) for r in self.spark.read.text(f"{self.folder}/index").collect()]

    def save(self, model: Model) -> int:
        """Save ``model`` as the next version, and return its number."""
        known = self.versions()
        version = known[-1] + 1 if known else 1
        fs = self._file("index")[1]
        while fs.exists(self._file(self._name(version))[0]):  # left by a save that failed
            version += 1
        model.write().save(self.path(version))
        self._saved.add(version)
        kept = [*known, version][-self.kept:]
        out = fs.create(self._file("index")[0], True)
        out.write(bytearray("\n".join(map(str, kept)) + "\n", "utf-8"))
        out.close()
        for old in set(known) - set(kept):
            if old in self._saved:
                fs.delete(self._file(self._name(old))[0], True)
        return version

    def load(self, version: int | None = None) -> Model:
        """The given version, or the latest."""
        if version is None:
            known = self.versions()
            if not known:
                raise FileNotFoundError(f"no model was saved under {self.folder}")
            version = known[-1]
        return DefaultParamsReader.loadParamsInstance(self.path(version), self.spark)

    def _file(self, name: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
