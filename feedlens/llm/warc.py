"""Web archives (WARC): write pages as records, and read archives as a Spark data source.

Writing stores each distinct payload once. Of the records that share a payload of at least
``min_shared_bytes``, the one with the smallest id is a ``response``; the others are ``revisit`` records
that refer to it. Records are plain text lines to Spark, so its own writer commits the files. They are
compressed with gzip, as archives usually are; plain ones take about as much room as the pages themselves.

Reading plans whole files, compressed or plain, as partitions. A task parses a record's headers first and
skips the payload of records that the pushed filters or ``payload=false`` rule out.

Defined results: a NULL payload is written as an empty one; a NULL URL leaves out its header; rows that
repeat the smallest id of a shared payload are all responses; an empty table gives an archive without
records.
"""

from __future__ import annotations

import gzip
import io

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, In, InputPartition

from feedlens.llm.shared_files import locate
from feedlens.llm.tables import corpus_table
from feedlens.session import run_folder

RESPONSE, REVISIT = "response", "revisit"
MIN_SHARED_BYTES = 100
END = "\r\n"
ID_PREFIX = "<urn:page:"
# Result columns and the headers they come from.
HEADERS = {"record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri",
           "payload_digest": "warc-payload-digest", "refers_to": "warc-refers-to"}
SCHEMA = ", ".join(f"{c} string" for c in HEADERS) + ", payload_bytes long, payload binary"
PARTITION_BYTES = 64 << 20
BATCH_BYTES = 4 << 20


def _record(key: Column, url: Column, payload: Column, digest: Column, refers_to: Column, date: str) -> Column:
    revisit = refers_to.isNotNull()
    urn = lambda k: F.concat(F.lit(ID_PREFIX), F.coalesce(k.cast("string"), F.lit("")), F.lit(">"))
    safe_url = F.regexp_replace(F.regexp_replace(url, "\r", "%0D"), "\n", "%0A")
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "),
                    F.octet_length(payload).cast("string"), F.lit(END * 2))
    body = F.when(revisit, http).otherwise(F.concat(http, payload))
    return F.concat(
        F.lit(f"WARC/1.1{END}WARC-Type: "), F.when(revisit, REVISIT).otherwise(RESPONSE),
        F.lit(f"{END}WARC-Record-ID: "), urn(key), F.lit(f"{END}WARC-Date: {date}"),
        F.coalesce(F.concat(F.lit(f"{END}WARC-Target-URI: "), safe_url), F.lit("")),
        F.lit(f"{END}WARC-Payload-Digest: sha256:"), digest,
        F.when(revisit, F.concat(F.lit(f"{END}WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest{END}WARC-Refers-To: "), urn(refers_to))).otherwise(F.lit("")),
        F.lit(f"{END}Content-Type: application/http;msgtype=response{END}Content-Length: "),
        F.octet_length(body).cast("string"), F.lit(END * 2), body, F.lit(END))


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html",
                   min_shared_bytes: int = MIN_SHARED_BYTES, date: str = "1970-01-01T00:00:00Z", compression: str = "gzip") -> None:
    """Write one record for each row of ``pages`` into archive files in ``folder``. ``compression`` is gzip or none."""
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.coalesce(F.col(payload).cast("string"), F.lit("")).alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    shared = (rows.filter(F.octet_length("payload") >= min_shared_bytes).groupBy("digest")
              .agg(F.min("key").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1").select("digest", "first"))
    rows = rows.join(shared, "digest", "left")
    refers_to = F.when(~F.col("key").eqNullSafe(F.col("first")), F.col("first"))
    records = rows.select(_record(F.col("key"), F.col("url"), F.col("payload"), F.col("digest"), refers_to, date).alias("value"))
    records.write.option("lineSep", END).option("compression", compression).text(folder)


class ArchiveFiles(InputPartition):
    def __init__(self, paths: list[str]):
        self.paths = paths


class ArchiveReader(DataSourceReader):
    """Plans files as partitions and yields Arrow batches of the wanted records."""

    def __init__(self, options: dict):
        self.folder = options["path"]
        self.with_payload = str(options.get("payload", "true")).lower() != "false"
        self.wanted: dict[str, set] = {}

    def pushFilters(self, filters):
        """Take equality filters on header columns; Spark applies the others."""
        for f in filters:
            if isinstance(f, (EqualTo, In)) and len(f.attribute) == 1 and f.attribute[0] in HEADERS:
                values = {f.value} if isinstance(f, EqualTo) else set(f.value)
                name = f.attribute[0]
                self.wanted[name] = self.wanted.get(name, values) & values
            else:
                yield f

    def partitions(self):
        system, folder = locate(self.folder)
        found = system.get_file_info(fs.FileSelector(folder, recursive=True))
        files = sorted((f.path, f.size) for f in found if f.is_file and f.size and not f.base_name.startswith(("_", ".")))
        groups, size = [[]], 0
        for path, n in files:
            if groups[-1] and size + n > PARTITION_BYTES:
                groups.append([])
                size = 0
            groups[-1].append(path)
            size += n
        return [ArchiveFiles(g) for g in groups]

    def read(self, partition):
        system, _ = locate(self.folder)
        schema = pa.schema([(c, pa.string()) for c in HEADERS] + [("payload_bytes", pa.int64()), ("payload", pa.binary())])
        rows, size = [], 0
        for path in partition.paths:
            with system.open_input_file(path) as source:
                plain = gzip.GzipFile(fileobj=source) if path.endswith(".gz") else source
                for row in self._records(io.BufferedReader(plain, 1 << 18)):
                    rows.append(row)
                    size += 500 + len(row[-1] or b"")
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    def _records(self, source):
        while line := source.readline():
            if not line.startswith(b"WARC/"):
                continue  # the blank lines between records
            headers = _headers(source)
            length, start = int(headers["content-length"]), source.tell()
            values = {c: headers.get(h) for c, h in HEADERS.items()}
            if all(values[c] in wanted for c, wanted in self.wanted.items()):
                size, payload = length, None
                if headers.get("content-type", "").startswith("application/http"):
                    source.readline()
                    size = int(_headers(source).get("content-length", 0))
                if self.with_payload and values["record_type"] != REVISIT:
                    payload = source.read(start + length - source.tell())
                yield *values.values(), size, payload
            source.seek(start + length)


def _headers(source) -> dict[str, str]:
    found = {}
    while (line := source.readline().rstrip(b"\r\n")):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.lower()] = value.strip()
    return found


class ArchiveSource(DataSource):
    """``spark.read.format("warc").option("payload", "false").load(folder)``"""

    @classmethod
    def name(cls):
        return "warc"

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        return ArchiveReader(dict(self.options))


def read_archives(spark: SparkSession, folder: str, payload: bool = True) -> DataFrame:
    """The records of all archives in ``folder``. ``payload_bytes`` is the full payload's size, also of
    revisits, whose own ``payload`` is NULL."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(ArchiveSource)
    return spark.read.format("warc").option("payload", str(payload).lower()).load(folder)


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page of the crawl and report what the archives hold. Sizes and digests of responses
    are computed from the payloads read back."""
    folder = run_folder(spark, "warc")
    write_archives(corpus_table(spark, root, "pages"), folder)
    records = read_archives(spark, folder)
    page = lambda c: F.regexp_extract(c, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    return records.select(
        page("record_id").alias("page_id"),
        F.coalesce(F.octet_length("payload").cast("long"), F.col("payload_bytes")).alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"), "target_uri")
