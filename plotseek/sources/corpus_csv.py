"""Read source records from CSV files embedded in a table or from CSV exports in storage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_position,
    arrays_overlap,
    coalesce,
    col,
    count_if,
    get,
    lit,
    posexplode_outer,
    regexp_replace,
    when,
)

from plotseek.files import Folder
from plotseek.functions import csv_text
from plotseek.operators.scaling import with_column_no_pushdown
from plotseek.operators.staging import is_complete
from plotseek.sources.reports import CSV_OPTIONS
from plotseek.workspace import create_local_dataframe

# Maps corpus CSV headers to output column names.
HEADER_FIELDS = {
    "Title": "title",
    "Author": "author",
    "Link": "link",
    "ID": "source_id",
    "Bookshelf": "bookshelf",
    "Text": "text",
}
REQUIRED_HEADERS = ["Title", "Text"]


def inspect_files(files: DataFrame) -> DataFrame:
    """Validate each file's ``csv_text``, adding ``header``, ``status`` and ``absent_columns``."""
    text, header = col("csv_text"), col("header")
    missing = array_except(lit(list(HEADER_FIELDS)), header)
    status = (
        when(header.isNull(), "empty")
        .when(csv_text.has_unclosed_quote(text), "truncated")
        .when(arrays_overlap(missing, lit(REQUIRED_HEADERS)), "bad_header")
        .otherwise("ok")
    )
    # A file that starts with an unclosed quote has no complete record, but is not empty.
    header_record = coalesce(csv_text.first_record(text), when(text.contains('"'), ""))
    validated = with_column_no_pushdown(
        files.withColumn("header", csv_text.fields(header_record)), "status", status
    )
    is_parsable = col("status").isin("ok", "bad_header")
    return validated.withColumn(
        "absent_columns", when(is_parsable, array_join(missing, ","))
    )


def rejected_files(files: DataFrame) -> DataFrame:
    """Return the files that fail validation, with the rejection ``reason``."""
    rejected = inspect_files(files).filter(col("status") != "ok")
    return rejected.select("file_id", "dataset", col("status").alias("reason"))


def read_records(files: DataFrame) -> DataFrame:
    """Parse valid files into numbered records, mapping columns by each file's own header."""
    records = _split_records(inspect_files(files)).filter(col("record_no") > 0)
    return records.select("file_id", "record_no", "dataset", *HEADER_FIELDS.values())


def audit_files(files: DataFrame) -> DataFrame:
    """Return each file's status, missing columns, and counts of ``records`` and ``books``."""
    is_data_row = col("record_no") > 0
    return (
        _split_records(inspect_files(files))
        .groupBy("file_id", "dataset", "status", "absent_columns")
        .agg(
            count_if(is_data_row).alias("records"),
            count_if(is_data_row & is_complete()).alias("books"),
        )
    )


def _split_records(inspected_files: DataFrame) -> DataFrame:
    """Explode files into one row per record, with the header as record 0.

    A rejected file yields a single row with a null ``record_no``.
    """
    records = when(col("status") == "ok", csv_text.records(col("csv_text")))
    exploded = inspected_files.select(
        "*", posexplode_outer(records).alias("record_no", "record")
    )
    field_cols = {
        field: get("values", array_position("header", name).cast("int") - 1)
        for name, field in HEADER_FIELDS.items()
    }
    return with_column_no_pushdown(
        exploded, "values", csv_text.fields(col("record"))
    ).withColumns(field_cols)


def write_files(files: DataFrame, path: str) -> None:
    """Write each ``csv_text`` to its own UTF-8 file, partitioned by ``dataset`` and ``file_id``."""
    texts = files.select("csv_text", "dataset", "file_id").dropna()
    texts.write.partitionBy("dataset", "file_id").text(path, lineSep="\n")


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per file from a directory with the partition layout of ``write_files``."""
    schema = "csv_text string, dataset string, file_id bigint"
    if not any(name.startswith("dataset=") for name in Folder(spark, path).names()):
        return create_local_dataframe(spark, [], schema)
    files = spark.read.schema(schema).text(path, wholetext=True).fillna({"dataset": ""})
    return files.withColumn("csv_text", regexp_replace("csv_text", r"\n\z", ""))


def read_export(spark: SparkSession, path: str, dataset: str) -> DataFrame:
    """Read records from a CSV file of any size, or a directory of files with the same header."""
    df = spark.read.options(**CSV_OPTIONS, multiLine=True, enforceSchema=False).csv(
        path
    )
    missing = [name for name in REQUIRED_HEADERS if name not in df.columns]
    if missing:
        raise ValueError(f"{path} lacks the columns {missing}.")
    field_cols = [
        (df[name] if name in df.columns else lit(None).cast("string")).alias(field)
        for name, field in HEADER_FIELDS.items()
    ]
    return df.select(lit(dataset).alias("dataset"), *field_cols)
