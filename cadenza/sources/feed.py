"""Reading the track feed and the other input tables.

The feed arrives as a UTF-8 CSV export with a header line.  Columns are bound
by position to the 21 declared feed columns; the header's names are ignored.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.schema import FEED_COLUMNS, FEED_SCHEMA, INPUT_TABLES

_CORRUPT = "_corrupt_record"

# Spark's CSV reader turns a field equal to ``nullValue`` into null.  With the
# default (the empty string) a quoted "" would also read as null, so the
# marker is a NUL character, which a UTF-8 text export never holds; an
# unquoted empty field still reads as null.
_NULL_MARKER = "\u0000"

# Boolean spellings PostgreSQL accepts that Spark's cast does not.
_EXTRA_BOOLEANS = {"on": True, "off": False}


class FeedReadError(ValueError):
    """The feed file has a value that does not parse or a line of the wrong length."""


def _typed(name: str, dtype: T.DataType) -> Column:
    raw = F.col(name)
    if isinstance(dtype, T.StringType):
        return raw
    if isinstance(dtype, T.BooleanType):
        low = F.lower(F.trim(raw))
        cast = raw.try_cast("boolean")
        for word, value in _EXTRA_BOOLEANS.items():
            cast = F.when(low == word, F.lit(value)).otherwise(cast)
        return cast
    return raw.try_cast(dtype.simpleString())


def read_track_feed(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read a CSV track feed into the 21 typed feed columns, failing on bad input.

    Quoted commas, doubled quotes and quoted newlines are kept; text is not
    trimmed.  ``multi_line`` lets a quoted field span lines; it makes each file
    one split, so a caller whose exports never hold newlines can turn it off to
    read one large file in parallel.

    The whole file is checked first (one scan): a value that does not parse for
    its column type, or a line with the wrong number of fields, raises
    :class:`FeedReadError` and no DataFrame is returned.
    """
    text_schema = T.StructType(
        [T.StructField(n, T.StringType(), True) for n, _ in FEED_COLUMNS]
        + [T.StructField(_CORRUPT, T.StringType(), True)]
    )
    raw = (
        spark.read.schema(text_schema)
        .option("header", True)
        .option("multiLine", multi_line)
        .option("escape", '"')
        .option("nullValue", _NULL_MARKER)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", _CORRUPT)
        .option("encoding", "UTF-8")
        .csv(path)
    )
    typed_cols = [_typed(n, t).alias(n) for n, t in FEED_COLUMNS]
    problems = [
        F.when(F.col(n).isNotNull() & _typed(n, t).isNull(), F.lit(n))
        for n, t in FEED_COLUMNS
        if not isinstance(t, T.StringType)
    ]
    bad_value = F.coalesce(*problems)
    bad = raw.select(
        F.when(F.col(_CORRUPT).isNotNull(), F.lit("field count")).otherwise(bad_value).alias("problem"),
        F.col("source_row"),
    ).where(F.col("problem").isNotNull())
    first = bad.limit(1).collect()
    if first:
        raise FeedReadError(
            f"feed {path}: unparseable input ({first[0]['problem']}) near source_row {first[0]['source_row']!r}"
        )
    return raw.select(*typed_cols)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read an input table ``<tables_dir>/<name>.parquet`` with its declared schema."""
    schema = INPUT_TABLES[name]
    df = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_feed(spark: SparkSession, tables_dir: str, name: str = "track_feed") -> DataFrame:
    """Read a feed delivery stored as Parquet (already split into typed columns)."""
    return read_table(spark, tables_dir, name)


__all__ = ["FEED_SCHEMA", "FeedReadError", "read_feed", "read_table", "read_track_feed"]
