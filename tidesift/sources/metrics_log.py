"""Read metrics logs written by this library, as well as plain seven-field logs from other loaders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    get,
    lit,
    struct,
    transform,
    trim,
)
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from tidesift import storage
from tidesift.functions.csv_lines import field_text, raw_fields
from tidesift.functions.times import parse_timestamp
from tidesift.operators.alignment import require_columns
from tidesift.operators.cleaning import coerce_integers, nans_to_null
from tidesift.operators.joins import LookupTable
from tidesift.operators.ordering import with_position
from tidesift.scratch import checkpoint
from tidesift.sources.lines import FILE_ORDER, with_file_order
from tidesift.sources.parquet import scan_parquet

# The seven fields required in every metrics log, in header order.
LOGGED_FIELDS = StructType(
    [
        StructField("timestamp", StringType()),
        StructField("processing_time", DoubleType()),
        StructField("rows_processed", LongType()),
        StructField("rows_per_second", DoubleType()),
        StructField("cpu_usage", DoubleType()),
        StructField("batch_size", LongType()),
        StructField("memory_mb", DoubleType()),
    ]
)
NUMERIC_FIELDS = tuple(LOGGED_FIELDS.names[1:])


def scan_metrics_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a metrics log as ``seq``, which increases in line order, and the seven logged fields.

    ``path`` is a CSV file, a directory of CSV files read in name order, or a ``.parquet`` table that already has
    ``seq``. Each file is parsed using its own header, and counts may be formatted like ``9000.0``. Raises
    ``ValueError`` if the log does not exist or a header is missing a field.
    """
    if not storage.exists(spark, path):
        raise ValueError(f"The metrics log {path} does not exist.")
    columns = ["seq", *LOGGED_FIELDS.names]
    if path.endswith(".parquet"):
        return require_columns(scan_parquet(spark, path), columns).select(columns)

    # Read a single file regardless of its extension; in a directory, read only the CSV files.
    pattern = "*" if storage.file_exists(spark, path) else "*.csv"
    scan_df = with_file_order(
        spark.read.text(path, pathGlobFilter=pattern, recursiveFileLookup=True)
    )
    lines_df = checkpoint(scan_df.where(trim("value") != ""))
    joined_df = _header_field_positions(lines_df, path).join(
        lines_df, "inner", spread_by="_line"
    )
    data_df = joined_df.where(struct("_block", "_line") != col("_header")).withColumn(
        "value", raw_fields(col("value"))
    )
    parsed_df = data_df.select(
        *FILE_ORDER,
        *(field_text(get("value", name)).alias(name) for name in LOGGED_FIELDS.names),
    )
    double_columns = [
        field.name for field in LOGGED_FIELDS if field.dataType == DoubleType()
    ]
    typed_df = coerce_integers(parsed_df, set(NUMERIC_FIELDS) - set(double_columns))
    log_df = checkpoint(
        typed_df.withColumns(
            {name: col(name).try_cast("double") for name in double_columns}
        )
    )
    return with_position(log_df, FILE_ORDER, "seq").select(columns)


def _header_field_positions(lines_df: DataFrame, path: str) -> LookupTable:
    """Build a per-file lookup of the header line's position (``_header``) and each logged field's index in it."""
    first_line = F.min(struct(struct("_block", "_line").alias("_header"), "value"))
    headers_df = (
        lines_df.groupBy("_file")
        .agg(first_line.alias("first"))
        .select("_file", "first.*")
    )
    header_names = transform(raw_fields(col("value")), field_text)
    positions = {
        name: coalesce(array_position(header_names, name), lit(0)).cast("int") - 1
        for name in LOGGED_FIELDS.names
    }
    lookup = LookupTable(headers_df.withColumns(positions).drop("value"), ["_file"])
    min_positions = lookup.table.agg(*map(F.min, positions)).first()
    if missing_fields := [
        name for name, position in zip(positions, min_positions) if position == -1
    ]:
        raise ValueError(
            f"A header in the metrics log {path} lacks {', '.join(missing_fields)}."
        )
    return lookup


def import_metrics_log(spark: SparkSession, path: str, table_folder: str) -> DataFrame:
    """Save a CSV log as a typed table with 0-based ``line_index``, ``logged_at`` and numeric fields (NaN as null)."""
    typed_df = scan_metrics_log(spark, path).select(
        col("seq").alias("line_index"),
        parse_timestamp(col("timestamp")).alias("logged_at"),
        *NUMERIC_FIELDS,
    )
    return storage.write_table(nans_to_null(typed_df), table_folder)
