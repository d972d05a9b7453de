"""File readers and writers that round-trip values losslessly, including in CSV and JSON."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.sources.schemas import INPUTS
from tallyhouse.storage.files import Folder

SOURCE_FORMATS = ("parquet", "orc", "csv", "json")
SELF_DESCRIBING_FORMATS = ("parquet", "orc")

_MICROSECOND_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    # The default is NUL, which would drop any NUL character that precedes a quote.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_WRITE_OPTIONS = {
    "csv": _CSV_DIALECT | _MICROSECOND_TIMESTAMP_OPTIONS,
    "json": _MICROSECOND_TIMESTAMP_OPTIONS,
}


def get_read_options(file_format: str) -> dict[str, str]:
    """Return reader options that fail the job on a malformed record or a mismatched CSV header.

    In CSV, an empty field is null and ``""`` is an empty string. Spark only distinguishes them when ``nullValue``
    is non-empty, so it is set to a random sentinel. Quoted fields may span lines, so CSV files are not
    splittable: deliver large tables as multiple files to read them in parallel.
    """
    if file_format == "csv":
        return _CSV_DIALECT | {
            "mode": "FAILFAST",
            "enforceSchema": "false",
            "multiLine": "true",
            "nullValue": uuid4().hex,
            "unescapedQuoteHandling": "RAISE_ERROR",
        }
    return {"mode": "FAILFAST"} if file_format == "json" else {}


def read_files(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Read the file or folder at ``path`` with an explicit schema."""
    return (
        spark.read.format(file_format)
        .schema(schema)
        .options(**get_read_options(file_format))
        .load(path)
    )


def infer_schema(
    spark: SparkSession, path: str, file_format: str, *, every_file: bool
) -> StructType:
    """Infer the schema of the files at ``path``. JSON requires a scan; CSV yields its header columns as strings."""
    reader = spark.read.format(file_format).options(**get_read_options(file_format))
    return reader.load(path, mergeSchema=every_file).schema


def export_files(df: DataFrame, path: str, file_format: str) -> None:
    """Write ``df`` to a new folder at ``path`` so that ``read_files`` can read it back losslessly."""
    df.write.format(file_format).options(**_WRITE_OPTIONS.get(file_format, {})).save(
        path
    )


def get_table_path(folder: str, name: str, file_format: str = "parquet") -> str:
    """Return the path of input table ``name`` under ``folder``. It may be a single file or a folder of files."""
    return f"{folder.rstrip('/')}/{name}.{file_format}"


def read_input(
    spark: SparkSession, folder: str, name: str, file_format: str = "parquet"
) -> DataFrame:
    """Read input table ``name``, preserving its existing ingestion or extraction timestamps."""
    return read_files(
        spark,
        get_table_path(folder, name, file_format),
        INPUTS[name].schema,
        file_format,
    )


def read_input_if_needed(
    spark: SparkSession, folder: str, name: str, file_format: str = "parquet"
) -> DataFrame:
    """Like ``read_input``, but defer the error for a missing table until a job evaluates its rows.

    Spark eliminates joins whose columns are unused, so a revenue report can run without shipments, for example.
    """
    path = get_table_path(folder, name, file_format)
    if Folder(spark, path).exists():
        return read_input(spark, folder, name, file_format)
    error_expr = F.raise_error(f"This job needs {path}, which does not exist.")
    columns = (
        error_expr.cast(field.dataType).alias(field.name)
        for field in INPUTS[name].schema
    )
    return (
        spark.range(1, numPartitions=1)
        .filter(error_expr.cast("boolean"))
        .select(*columns)
    )
