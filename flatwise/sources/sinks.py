"""Writers that overwrite their previous output, so that jobs are safe to rerun."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from flatwise.runtime.filesystem import list_dir, concat_files, delete_owned_path
from flatwise.runtime.storage import scratch_path

# Standard CSV: a header, quotes doubled inside quoted fields, and no whitespace trimming.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Multiline CSV files are not splittable across tasks, so cap the number of rows per file.
CSV_FILE_ROWS = 500_000

# Name prefixes of the files that Spark and its committers write to an output directory.
_OUTPUT_FILE_PREFIXES = (
    "part-",
    ".part-",
    "_SUCCESS",
    "._SUCCESS",
    "_temporary",
    "__magic",
)


def require_replaceable(
    spark: SparkSession, path: str, prefixes: tuple[str, ...]
) -> None:
    """Raise if `path` contains anything but previous output, to guard against a mistyped path."""
    for name in list_dir(spark, path):
        if not name.startswith(prefixes):
            raise FileExistsError(f"Refusing to replace {path}: it holds {name!r}")


def _get_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    require_replaceable(df.sparkSession, path, _OUTPUT_FILE_PREFIXES)
    return df.write.mode("overwrite")


def write_csv(df: DataFrame, path: str) -> None:
    """Write a directory of UTF-8 CSV files with headers."""
    options = {**CSV_DIALECT, "lineSep": "\n", "maxRecordsPerFile": CSV_FILE_ROWS}
    _get_overwrite_writer(df, path).options(**options).csv(path)


def write_single_csv(df: DataFrame, path: str) -> None:
    """Write one UTF-8 CSV file with a header, preserving row order. `path` must not exist yet.

    Tasks write part files in parallel, which are then concatenated byte for byte.
    """
    spark, part_paths = df.sparkSession, []
    temp_dir = scratch_path(spark, "csv-parts")
    options = {**CSV_DIALECT, "lineSep": "\n", "maxRecordsPerFile": 0}
    for section, section_df in {"header": df.limit(0), "records": df}.items():
        section_df.write.options(**options).csv(
            f"{temp_dir}/{section}", header=section == "header"
        )
        names = [
            name
            for name in list_dir(spark, f"{temp_dir}/{section}")
            if name.startswith("part-")
        ]
        names.sort(key=lambda name: int(name.split("-")[1]))
        part_paths += [f"{temp_dir}/{section}/{name}" for name in names]
    concat_files(spark, part_paths, path)
    delete_owned_path(spark, temp_dir)


def read_written_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read `write_csv` output. All values round-trip, except that empty strings become null."""
    options = {**CSV_DIALECT, "lineSep": "\n", "multiLine": "true", "mode": "FAILFAST"}
    return spark.read.schema(schema).options(**options).csv(path)


def write_json(df: DataFrame, path: str) -> None:
    """Write a directory of JSON Lines files, including null fields."""
    _get_overwrite_writer(df, path).json(path, ignoreNullFields=False)


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table and return a DataFrame that reads it back."""
    _get_overwrite_writer(df, path).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_table(df: DataFrame, path: str) -> None:
    """Write a table, inferring the format from the path's extension."""
    writers = {"csv": write_csv, "json": write_json, "parquet": write_parquet}
    extension = path.rstrip("/").rpartition(".")[2]
    if extension not in writers:
        raise ValueError(
            f"{path} should end in one of {[f'.{ext}' for ext in writers]}"
        )
    writers[extension](df, path)
