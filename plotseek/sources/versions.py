"""Versioned storage with immutable data files and atomic manifest commits.

Each write goes to a new directory, a *part*, and becomes visible when a small manifest referencing
it is committed. A job that fails mid-write leaves only an orphaned directory, and readers of the
previous version are unaffected. Assumes a single writer at a time.
"""

import json
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import TypedDict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from plotseek.errors import ConcurrentWriteError
from plotseek.files import Folder, TempFolder
from plotseek.operators.scaling import union_all
from plotseek.workspace import create_local_dataframe


class Part(TypedDict):
    """Metadata for a written Parquet directory: root-relative path, schema and partitioning."""

    folder: str
    schema: str
    by_dataset: bool


class VersionedFolder:
    """A root directory of parts, tracked by a versioned manifest with caller-defined content."""

    def __init__(self, spark: SparkSession, root: str, manifest_dir: str = "_manifest"):
        self.spark = spark
        self.root = root
        self._versions = Folder(spark, f"{root}/{manifest_dir}")
        self._written: dict[str, TempFolder] = {}

    def _latest(self) -> tuple[int, dict]:
        names = [name for name in self._versions.names() if name.endswith(".json")]
        if not names:
            return 0, {}
        return int(names[-1].removesuffix(".json")), json.loads(
            self._versions.read_text(names[-1])
        )

    def manifest(self) -> dict:
        """Return the latest manifest, or an empty dict if none has been committed."""
        return self._latest()[1]

    @contextmanager
    def publishing(self) -> Iterator[dict]:
        """Yield the manifest for modification, then commit it atomically as a new version."""
        version, manifest = self._latest()
        yield manifest
        if not self._versions.create_text(
            f"{version + 1:010}.json", json.dumps(manifest)
        ):
            raise ConcurrentWriteError(f"Another job has just written to {self.root}.")

    def write_part(self, df: DataFrame, prefix: str, by_dataset: bool = False) -> Part:
        """Write a new part, which is not visible to readers until committed."""
        folder = TempFolder(self.spark, self.root, prefix)
        df.write.parquet(folder.path, partitionBy="dataset" if by_dataset else None)
        self._written[folder.name] = folder
        return Part(folder=folder.name, schema=df.schema.toDDL(), by_dataset=by_dataset)

    def discard(self, part: Part) -> None:
        """Delete a part if this instance wrote it; otherwise do nothing."""
        if folder := self._written.pop(part["folder"], None):
            folder.remove()

    def read_parts(self, *parts: Part) -> DataFrame:
        """Read parts that share a schema into one DataFrame."""
        paths = [f"{self.root}/{part['folder']}" for part in parts]
        df = self.spark.read.schema(parts[0]["schema"]).parquet(*paths)
        # Spark reads an empty partition value back as null.
        return df.fillna({"dataset": ""}) if parts[0]["by_dataset"] else df

    def read_datasets(self, parts: Mapping[str, Part], empty_schema: str) -> DataFrame:
        """Read each dataset from the part it maps to, pruning other datasets' partitions."""
        dfs = []
        for part in {part["folder"]: part for part in parts.values()}.values():
            datasets = [dataset for dataset in parts if parts[dataset] == part]
            dfs.append(self.read_parts(part).filter(col("dataset").isin(datasets)))
        return (
            union_all(dfs)
            if dfs
            else create_local_dataframe(self.spark, [], empty_schema)
        )
