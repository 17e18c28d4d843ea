"""Exactly-once sink for streaming micro-batches."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from plotseek.files import Folder
from plotseek.operators.scaling import top_per_group
from plotseek.sources.versions import VersionedFolder


class SinkTable:
    """An idempotent streaming sink. A batch retried after a failure is committed only once.

    Each batch writes only its own rows and one small commit file, regardless of table history.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = VersionedFolder(spark, path)
        self._receipts = Folder(spark, f"{path}/_batches")

    def append(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a batch's rows."""
        self._write(batch_df, batch_id, [])

    def update(self, keys: Sequence[str], batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch's rows by ``keys``."""
        self._write(
            batch_df.withColumn("batch_id", lit(batch_id).cast("bigint")),
            batch_id,
            keys,
        )

    def read(self) -> DataFrame:
        """Read all committed batches, keeping only the latest row per key for upserts."""
        names = [name for name in self._receipts.names() if name.endswith(".json")]
        if not names:
            raise LookupError(f"No batch has been written to {self._folder.root} yet.")
        commits = [json.loads(self._receipts.read_text(name)) for name in names]
        df = self._folder.read_parts(*(commit["part"] for commit in commits))
        if keys := commits[0]["keys"]:
            return top_per_group(df, keys, [desc("batch_id")], 1).drop(
                "rank", "batch_id"
            )
        return df

    def _write(self, batch_df: DataFrame, batch_id: int, keys: Sequence[str]) -> None:
        part = self._folder.write_part(batch_df, f"batch-{batch_id}")
        commit = json.dumps({"part": part, "keys": list(keys)})
        if not self._receipts.create_text(f"{batch_id:010}.json", commit):
            self._folder.discard(part)
