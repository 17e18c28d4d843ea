"""Write job results and reports for users and downstream consumers."""

import logging
from itertools import chain, count

from pyspark.sql import DataFrame, SparkSession

from plotseek.files import Folder
from plotseek.workspace import generate_output_path

logger = logging.getLogger(__name__)

# RFC 4180: quotes are escaped by doubling, and whitespace is preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class Output:
    """A job's output directory, defaulting to a new subdirectory of the shared directory.

    Reports are never overwritten. If a report name already exists, a numeric suffix is appended.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or generate_output_path(spark, "output")

    def path(self, name: str) -> str:
        """Return the path for ``name``, which is stable across runs in this directory."""
        logger.info("Output %s is in %s", name, self.folder)
        return f"{self.folder}/{name}"

    def new_path(self, name: str) -> str:
        """Return an unused path for ``name``, appending a numeric suffix if needed."""
        existing = set(Folder(self.spark, self.folder).names())
        candidates = chain([name], (f"{name}-{suffix}" for suffix in count(2)))
        return self.path(
            next(candidate for candidate in candidates if candidate not in existing)
        )

    def table(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as a Parquet table and read it back."""
        path = self.new_path(name)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def csv(self, name: str, df: DataFrame) -> None:
        """Write UTF-8 CSV files with a header row. Nulls are written as empty fields."""
        df.write.options(**CSV_OPTIONS).csv(self.new_path(name))

    def lines(self, name: str, df: DataFrame) -> None:
        """Write a single-column DataFrame as lines of UTF-8 text."""
        df.write.text(self.new_path(name))
