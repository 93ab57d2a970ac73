"""Words of whole texts, as column expressions and as a helper for Python tasks.

A word is a run of digits, letters a-z and non-ASCII characters after A-Z is
lower-cased; every other ASCII character separates words.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_WORD_BYTES = re.compile(rb"[0-9a-z\x80-\xff]+")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only, so letters outside ASCII keep their case."""
    return F.translate(text, UPPER, UPPER.lower())


def words(text: Column) -> Column:
    """The words of a text in order, in their original case; null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS), "")


def word_bytes(text: bytes | None) -> list[bytes]:
    """The lower-cased words of a UTF-8 text in order; null has none.

    ``bytes.lower`` changes A-Z only, and in UTF-8 every byte of a non-ASCII
    character is 0x80 or above, so bytes can be matched without decoding.
    """
    return _WORD_BYTES.findall(text.lower()) if text else []


#: Rows sent to a Python worker at once.  Texts can be long, and this bounds a worker's memory.
BATCH_ROWS = 1_000


def small_batches(spark: SparkSession) -> None:
    """Let the Python tasks that follow get their rows in small batches, whatever the session was set to."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))


def free_name(table: DataFrame, name: str) -> str:
    """``name``, with underscores added until ``table`` has no such column."""
    taken = {column.lower() for column in table.columns}
    while name.lower() in taken:
        name += "_"
    return name
