"""Read the project tables under their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cirrus import schemas
from cirrus.session import ensure_utc

SCHEMAS = {
    "city_registry": schemas.REGISTRY_SCHEMA,
    "fetch_landing": schemas.LANDING_SCHEMA,
    "recorded_replies": schemas.REPLIES_SCHEMA,
    "run_manifest": schemas.MANIFEST_SCHEMA,
    "forecasts": schemas.TABLE_SCHEMA,
    "forecast_updates": schemas.UPDATES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a dataset folder, read with its declared schema."""
    ensure_utc(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table as a file stream: every new Parquet file of the table is a new micro-batch.

    A table is either a folder of part files or a single file; the stream watches
    the folder and, for a single file, only files carrying the table's name.
    """
    ensure_utc(spark)
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Executors and driver may see the path through another file system than the local one.
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).getFileStatus(folder).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}*.parquet").parquet(os.path.dirname(path))
