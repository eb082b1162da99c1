"""Headered CSV folders: export, typed read by position, and raw ingest by header name.

Writes quote fields holding commas, quotes or line breaks with doubled quotes
and keep leading and trailing spaces.  Reads accept quoted line breaks
(``multiLine``); a multi-line CSV file is not splittable, so the large calendar
export should be many part files, which the writer produces per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructType

from staylake.session import path_exists

# Options that keep text exactly as it is on the way out and back in.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_READ_OPTIONS = {**CSV_WRITE_OPTIONS, "multiLine": "true"}

# Field texts a raw export uses for "no value".
RAW_NULL_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan", "<NA>", "#N/A")


def write_csv_folder(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with ``df`` as headered CSV part files (no index column)."""
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


class MissingInputError(FileNotFoundError):
    """Some input folders are missing; all of them are named."""


def require_folders(spark: SparkSession, folders: dict[str, str]) -> None:
    """Fail naming every missing folder, before anything is read."""
    missing = [name for name, path in folders.items() if not path_exists(spark, path)]
    if missing:
        raise MissingInputError("missing input folders: " + ", ".join(missing))


def read_csv_typed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a headered CSV folder by column position into ``schema``; malformed rows fail the read."""
    return (spark.read.schema(schema).options(**CSV_READ_OPTIONS)
            .option("mode", "FAILFAST").option("enforceSchema", "true").csv(path))


def read_csv_by_name(spark: SparkSession, path: str, schema: StructType,
                     null_tokens: Sequence[str] = RAW_NULL_TOKENS, multi_line: bool = True) -> DataFrame:
    """Read a headered CSV folder, binding ``schema``'s columns by header name.

    Every field is read as text, ``null_tokens`` become NULL, then each column
    is cast to its declared type.  Columns absent from the header fail.  Turn
    ``multi_line`` off for tables without free text: files are then split
    across tasks instead of being read whole by one task each.
    """
    text = (spark.read.options(**CSV_READ_OPTIONS).option("multiLine", str(multi_line).lower())
            .option("mode", "FAILFAST").csv(path))
    missing = [f.name for f in schema.fields if f.name not in text.columns]
    if missing:
        raise ValueError(f"{path}: header lacks columns {missing}")
    cols = []
    for f in schema.fields:
        c = F.when(~F.col(f.name).isin(*null_tokens), F.col(f.name))
        if isinstance(f.dataType, IntegralType):
            c = c.cast("decimal(38,2)")  # exports write whole numbers with gaps as 2.0
        cols.append((c if isinstance(f.dataType, StringType) else c.cast(f.dataType)).alias(f.name))
    return text.select(*cols)


def with_null_tokens(df: DataFrame, null_tokens: Sequence[str] = RAW_NULL_TOKENS) -> DataFrame:
    """Text columns with ``null_tokens`` replaced by NULL, other columns unchanged."""
    return df.select(*[
        F.when(~F.col(f.name).isin(*null_tokens), F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, StringType) else F.col(f.name)
        for f in df.schema.fields])


def blank_as_null(df: DataFrame) -> DataFrame:
    """Empty text as NULL, so CSV's two spellings of "nothing" compare equal."""
    return with_null_tokens(df, ("",))


def rows_not_in(left: DataFrame, right: DataFrame) -> int:
    """Rows of ``left`` without a matching row of ``right`` (multiset difference, NULL equals NULL)."""
    return left.exceptAll(right.select(*left.columns)).count()
