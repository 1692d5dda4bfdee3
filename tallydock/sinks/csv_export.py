"""Lossless table exports as CSV files with headers, partitioned by batch.

Null is written as an empty field and an empty string as ``""``, so no string is reserved as a null marker.
Like a warehouse table, each export goes to a new subfolder, and a failed export leaves the
previous one in place. ``_export.json`` lists the current ``files``; external readers should use that manifest.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from tallydock.functions.names import CSV_SUFFIX
from tallydock.operators.scaling import is_clustered_by
from tallydock.session import concurrent_output_writers
from tallydock.storage import Folder
from tallydock.tables import BATCH_COLUMN
from tallydock.workspace import unique_name

# A multiline CSV file is read by a single task, so cap its size at write time.
MAX_FILE_ROWS = 500_000

_METADATA_FILE = "_export.json"
# Spark would read these partition values back as null, so they are escaped with an extra underscore.
_IS_RESERVED = rf"{BATCH_COLUMN} RLIKE r'\A(__HIVE_DEFAULT_PARTITION__)?_*\z'"
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_csv(df: DataFrame, path: str) -> str:
    """Replace the export at ``path`` with ``df`` and return the output folder's URI."""
    spark = df.sparkSession
    export_name = unique_name("export")
    export_root = Folder.at(spark, path)
    escaped_df = df.withColumn(
        BATCH_COLUMN, expr(f"IF({_IS_RESERVED}, {BATCH_COLUMN} || '_', {BATCH_COLUMN})")
    )
    writer = (
        escaped_df
        if is_clustered_by(df, BATCH_COLUMN)
        else escaped_df.hint("rebalance", BATCH_COLUMN)
    ).write.partitionBy(BATCH_COLUMN)
    # Spark reads this setting twice per write, so a load in another thread must not unset it in between.
    with concurrent_output_writers(spark):
        writer.options(**_CSV_OPTIONS, maxRecordsPerFile=MAX_FILE_ROWS).csv(
            (export_root / export_name).uri
        )
    files = sorted(
        entry.path
        for entry in export_root.entries(export_name, recursive=True)
        if entry.is_file
    )
    metadata = {
        "folder": export_name,
        "files": [file for file in files if file.endswith(CSV_SUFFIX)],
    }
    export_root.write_note(
        _METADATA_FILE, {**metadata, "schema": df.schema.jsonValue()}
    )
    return (export_root / export_name).uri


def list_stale_exports(spark: SparkSession, path: str) -> list[str]:
    """List the deletable folders of replaced or failed exports at ``path``. Call only while no export is running."""
    export_root = Folder.at(spark, path)
    current_folder = (export_root.read_note(_METADATA_FILE) or {}).get("folder")
    folders = (
        entry.path
        for entry in export_root.entries()
        if re.fullmatch("export_[0-9a-f]{16}", entry.path)
    )
    return sorted(
        (export_root / folder).uri for folder in folders if folder != current_folder
    )


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the current export at ``path`` with its original schema."""
    export_root = Folder.at(spark, path)
    metadata = export_root.read_note(_METADATA_FILE)
    if metadata is None:
        raise FileNotFoundError(f"There is no export in {export_root.uri}")
    # The reader converts nullValue to null even inside quotes. Use a sentinel that matches no value,
    # so only unquoted empty fields become null.
    reader = spark.read.schema(StructType.fromJson(metadata["schema"])).options(
        **_CSV_OPTIONS, multiLine=True, nullValue=uuid.uuid4().hex, mode="FAILFAST"
    )
    df = reader.csv((export_root / metadata["folder"]).pattern)
    return df.withColumn(
        BATCH_COLUMN,
        expr(
            f"IF({_IS_RESERVED}, left({BATCH_COLUMN}, length({BATCH_COLUMN}) - 1), {BATCH_COLUMN})"
        ),
    )
