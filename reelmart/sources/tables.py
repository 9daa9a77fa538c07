"""The seven import tables, read from a folder of Parquet files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.schemas import IMPORT_SCHEMAS


@dataclass(frozen=True)
class ImportTables:
    """The catalogue as loaded from its dumps, lists still comma-separated."""

    title_basics_import: DataFrame
    akas: DataFrame
    crew_import: DataFrame
    episode: DataFrame
    ratings: DataFrame
    name_basics_import: DataFrame
    principals: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


def cast_to_schema(df: DataFrame, name: str) -> DataFrame:
    """The declared columns of import table ``name``, cast to their types."""
    schema = IMPORT_SCHEMAS[name]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of ``folder``, its columns cast to the declared types."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return cast_to_schema(df, name) if name in IMPORT_SCHEMAS else df


def read_imports(spark: SparkSession, folder: str) -> ImportTables:
    """The seven import tables stored as ``<folder>/<table>.parquet``."""
    return ImportTables(**{name: read_table(spark, folder, name) for name in IMPORT_SCHEMAS})


def read_dump_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The raw lines of newer dump files: file_name, line_number, line."""
    return spark.read.parquet(f"{folder.rstrip('/')}/dump_lines.parquet") \
        .select("file_name", F.col("line_number").cast("bigint"), "line")
