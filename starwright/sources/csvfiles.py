"""UTF-8 CSV export of reports, and reading the files back as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Quote with '"' and double embedded quotes; keep spaces; NULL is an empty
# unquoted field and an empty string is written as "".
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}


def as_text(df: DataFrame) -> DataFrame:
    """Every column as text; decimals keep their scale as plain digits.

    A row whose only field is NULL would be an empty line, which CSV readers
    skip, so in a one-column file of numbers or dates a NULL is written as
    ``""``: no number or date is an empty string, so it still reads as
    "no value".
    """
    single = len(df.schema.fields) == 1
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            cols.append(c)
        elif single:
            cols.append(F.coalesce(c.cast("string"), F.lit("")).alias(f.name))
        else:
            cols.append(c.cast("string").alias(f.name))
    return df.select(*cols)


def csv_export(df: DataFrame, path: str) -> str:
    """Write ``df`` as UTF-8 CSV part files with a header line into folder ``path``.

    Each task writes its own part file, so the export scales with the data;
    a sorted report stays sorted across part files in name order.
    """
    as_text(df).write.mode("errorifexists").options(**_CSV_OPTIONS).csv(path)
    return path


# The reader maps an unquoted empty field to its null token and a quoted one
# ("") to the empty string; a token that never occurs in text keeps them apart.
_READ_NULL_TOKEN = "\u0000"


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read exported CSV files back with every column as a string.

    An empty unquoted field (a NULL) reads back as NULL and ``""`` as the
    empty string.
    """
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    opts = dict(_CSV_OPTIONS)
    opts.update({"emptyValue": "", "nullValue": _READ_NULL_TOKEN, "multiLine": "true", "mode": "FAILFAST"})
    return spark.read.schema(schema).options(**opts).csv(path)
