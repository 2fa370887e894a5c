"""Scans of the operational source tables with their declared schemas."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starwright.sources.schemas import SOURCE_SCHEMAS


FOOTERS_AT_A_TIME = 16
#: Bytes of the files that one micro-batch of a stream takes in, at least one file.
STREAM_BATCH_BYTES = 1 << 30


class SchemaMismatchError(ValueError):
    """A stored table does not carry the columns and types it was declared with."""


# Parquet physical types that Spark reads losslessly into a wider declared type.
_WIDENINGS = {
    (T.IntegerType, T.LongType),
    (T.ShortType, T.IntegerType),
    (T.ShortType, T.LongType),
    (T.ByteType, T.ShortType),
    (T.ByteType, T.IntegerType),
    (T.ByteType, T.LongType),
    (T.FloatType, T.DoubleType),
}


def _compatible(stored: T.DataType, declared: T.DataType) -> bool:
    if stored == declared:
        return True
    if isinstance(stored, T.DecimalType) and isinstance(declared, T.DecimalType):
        return (
            stored.scale == declared.scale
            and stored.precision <= declared.precision
        )
    return (type(stored), type(declared)) in _WIDENINGS


def table_path(location: str, name: str) -> str:
    """Path of one table stored as ``<location>/<name>.parquet``."""
    return f"{location.rstrip('/')}/{name}.parquet"


def verify_schema(stored: T.StructType, declared: T.StructType, what: str) -> None:
    """Raise :class:`SchemaMismatchError` unless ``stored`` can be read as ``declared``.

    A missing column would silently read as NULL, and a column of another
    type would fail late or convert; both are reported up front.
    """
    by_name = {f.name.lower(): f for f in stored.fields}
    problems = []
    for field in declared.fields:
        found = by_name.get(field.name.lower())
        if found is None:
            problems.append(f"missing column {field.name}")
        elif not _compatible(found.dataType, field.dataType):
            problems.append(
                f"column {field.name} is {found.dataType.simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatchError(f"{what}: " + "; ".join(problems))


def scan_with_schema(
    spark: SparkSession, path: str, schema: T.StructType, what: str | None = None
) -> DataFrame:
    """Read Parquet at ``path`` with ``schema`` after checking every file's stored schema.

    Only footers are read, several at a time.
    """
    stored = spark.read.parquet(path)
    files = [unquote(f) for f in stored.inputFiles()]

    def verify(file: str) -> None:
        verify_schema(spark.read.option("basePath", path).parquet(file).schema, schema, f"{what or path} ({file})")

    if len(files) > 1:
        with ThreadPoolExecutor(FOOTERS_AT_A_TIME) as pool:
            list(pool.map(verify, files))
    else:
        verify_schema(stored.schema, schema, what or path)
    return spark.read.schema(schema).parquet(path)


def source_scan(
    spark: SparkSession,
    location: str,
    name: str,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Read operational table ``name`` from ``location`` with its declared schema.

    Every stored row comes back unchanged: repeats stay, NULLs stay NULL.
    """
    declared = schema or SOURCE_SCHEMAS[name]
    return scan_with_schema(spark, table_path(location, name), declared, name)


def table_stream(spark: SparkSession, location: str, name: str) -> DataFrame:
    """``<location>/<name>.parquet`` and later arrivals ``<name>*.parquet`` as a stream.

    Each may be one file or a folder of part files.  A micro-batch takes the
    oldest unread files up to :data:`STREAM_BATCH_BYTES`, so the number of
    micro-batches follows the amount of data and not the number of files.
    """
    schema = SOURCE_SCHEMAS[name]
    verify_schema(spark.read.parquet(table_path(location, name)).schema, schema, name)
    rows = spark.readStream.schema(schema).option("maxBytesPerTrigger", STREAM_BATCH_BYTES)
    return rows.parquet(f"{location.rstrip('/')}/{name}*.parquet")


class SourceTables:
    """Lazily scanned operational tables under one location.

    Each table is verified and scanned once per instance; DataFrames are lazy,
    so Catalyst still prunes columns and pushes filters into every scan.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = source_scan(self.spark, self.location, name)
        return self._cache[name]


def inline_values(
    spark: SparkSession, rows: Sequence[Sequence], schema: T.StructType | str
) -> DataFrame:
    """A typed table from literal rows, as a ``VALUES`` list gives."""
    return spark.createDataFrame(list(rows), schema)
