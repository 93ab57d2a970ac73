r"""Write and read WARC archives.

``write_warc`` stores pages as WARC/1.1 records through Spark's own file writer, so any
file system that Spark can write works and lost tasks leave no partial files.  Pages with a
payload seen before become ``revisit`` records that name the first one.

``WarcDataSource`` reads archives, plain or gzipped, one file per partition.  It parses a
record's headers first.  Filters on header columns are checked there, and the block of a
record that fails them, or whose payload isn't wanted, is skipped without decoding.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterable, Iterator
from typing import BinaryIO

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition, IsNotNull, IsNull
from pyspark.sql.types import StructType

#: Payloads shorter than this are stored each time.
LEAST_SHARED_BYTES = 100
#: Columns and the header each comes from.
HEADERS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "date": "warc-date",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
    "payload_length": "x-payload-length",
}
_END = "\r\n\r\n"


def plan_records(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(id, url, payload, digest, refers_to) for every page.

    Of pages with equal payloads of at least ``LEAST_SHARED_BYTES`` bytes all but the one
    with the smallest id refer to it.  Null html is an empty payload.  Rows that repeat an
    id are records of their own.
    """
    payload = F.coalesce(F.col(html_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    shared = (
        rows.where(F.octet_length("payload") >= LEAST_SHARED_BYTES)
        .groupBy("digest")
        .agg(F.min("id").alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .select(F.col("digest").alias("shared_digest"), "first")
    )
    return rows.join(shared, F.col("digest") == F.col("shared_digest"), "left").select(
        "id", "url", "payload", "digest", F.when(F.col("id") != F.col("first"), F.col("first")).alias("refers_to")
    )


def write_warc(records: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write planned records (see ``plan_records``) below a new folder, gzipped.

    Line breaks and other controls in URLs are replaced by %0A, so they can't forge headers.
    """
    revisit = F.col("refers_to").isNotNull()
    size = F.octet_length("payload").cast("string")

    def line(name: str, *value) -> F.Column:
        """A header line, or nothing where its value is null."""
        return F.coalesce(F.concat(F.lit(f"{name}: "), *value, F.lit("\r\n")), F.lit(""))

    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), size, F.lit(_END))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("payload").cast("string")))
    urn = lambda column: (F.lit("<urn:page:"), F.col(column).cast("string"), F.lit(">"))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", *urn("id")),
        line("WARC-Date", F.lit(date)),
        line("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x1F\x7F]", "%0A")),
        line("WARC-Payload-Digest", F.lit("sha256:"), F.col("digest")),
        line("X-Payload-Length", size),
        line("WARC-Refers-To", *urn("refers_to")),
        line("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.lit("Content-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(F.col("block")).cast("string"),
        F.lit(_END),
        F.col("block"),
    )
    rows = records.withColumn("block", block).select(record.alias("value"))
    rows.write.option("lineSep", _END).option("compression", "gzip").text(path)


def read_warc(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """Records of all archives below ``path``; without ``payload`` that column is null and blocks are skipped."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    return spark.read.format("warc").option("payload", str(payload).lower()).load(path)


class WarcDataSource(DataSource):
    """``spark.read.format("warc").load(folder or file)``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(f"{c} {'bigint' if c == 'payload_length' else 'string'}" for c in HEADERS) + ", payload binary"

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options)


def _open(path: str) -> BinaryIO:
    system, inside = fs.FileSystem.from_uri(path)
    file = system.open_input_file(inside)
    packed = file.read(2) == b"\x1f\x8b"
    file.seek(0)
    return gzip.GzipFile(fileobj=file) if packed else file


def _uri(path: str) -> str:
    """A URI for a path as Spark writes it: ``/a``, ``file:/a`` or ``scheme://host/a``."""
    path = f"file://{path}" if path.startswith("/") else path
    return path.replace(":/", ":///", 1) if "://" not in path else path


def read_headers(file: BinaryIO) -> dict[str, str] | None:
    """Headers of the next record with lower-cased names, or None at the end; ValueError where no record starts."""
    first = file.readline()
    while first in (b"\r\n", b"\n"):
        first = file.readline()
    if not first:
        return None
    if not first.startswith(b"WARC/"):
        raise ValueError(f"no WARC record starts with {first[:40]!r}")
    headers = {}
    while (line := file.readline()) not in (b"\r\n", b"\n", b""):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        headers[name.strip().lower()] = value.strip()
    return headers


class WarcReader(DataSourceReader):
    def __init__(self, options: dict[str, str]) -> None:
        self.path = _uri(options["path"])
        self.payload = options.get("payload", "true") == "true"
        self.filters: list[tuple[str, frozenset | None, bool]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Take equality, IN and null tests of header columns; Spark evaluates the rest."""
        for test in filters:
            column = test.attribute[0] if isinstance(test, (EqualTo, In, IsNull, IsNotNull)) else None
            if column not in HEADERS or column == "payload_length":
                yield test
            elif isinstance(test, (EqualTo, In)):
                self.filters.append((column, frozenset([test.value] if isinstance(test, EqualTo) else test.value), True))
            else:
                self.filters.append((column, None, isinstance(test, IsNotNull)))

    def partitions(self) -> list[InputPartition]:
        system, inside = fs.FileSystem.from_uri(self.path)
        scheme = self.path[: self.path.index(inside)] if inside in self.path else "file://"
        info = system.get_file_info(inside)
        if info.type == fs.FileType.NotFound:
            raise FileNotFoundError(self.path)
        found = [info] if info.is_file else system.get_file_info(fs.FileSelector(inside, recursive=True))
        files = sorted(f.path for f in found if f.is_file and f.size and f.base_name[0] not in "._")
        return [InputPartition(scheme + f) for f in files] or [InputPartition(None)]

    def _wanted(self, row: dict[str, str | None]) -> bool:
        return all(row[c] in values if values is not None else (row[c] is not None) == there for c, values, there in self.filters)

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        if partition.value is None:
            return
        with _open(partition.value) as file:
            while (headers := read_headers(file)) is not None:
                row = {column: headers.get(name) for column, name in HEADERS.items()}
                size = int(headers.get("content-length", 0))
                wanted = self._wanted(row)
                payload = None
                if wanted and self.payload:
                    payload = file.read(size)
                    if len(payload) < size:
                        raise ValueError(f"{partition.value} ends inside a record")
                    if headers.get("content-type", "").startswith("application/http"):
                        payload = payload.partition(b"\r\n\r\n")[2]
                else:
                    file.seek(size, 1)
                if wanted:
                    row["payload_length"] = int(row["payload_length"]) if row["payload_length"] else None
                    yield (*row.values(), payload)
