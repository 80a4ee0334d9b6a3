"""Write web pages as WARC archives, and recover valid records from possibly corrupt archives.

Reads and writes use Spark's built-in file sources, so they work on any file system that Spark
supports, and failed or duplicate task attempts never leave visible output.
"""

import string
import uuid
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import batched
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.llm.kernels import map_batches, map_slices
from barloom.llm.staging import broadcast_if_small, settle
from barloom.llm.warc_format import (
    MAX_VALUE_BYTES,
    CorruptRange,
    Record,
    compress_gzip_member,
    serialize_record,
    parse_archive,
    sha1_base32,
)

_BUNDLE_BYTES = 1 << 20
_ROWS_PER_BATCH = 256
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_SCAN_SCHEMA = """archive string, start long, end long, damage string, record_type string, record_id string,
    refers_to_id string, page_id string, url string, payload_digest string, payload binary"""


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    archive_megabytes: int = 32,
    level: int = 4,
) -> None:
    """Write a record per row of ``pages`` (page_id, url, html) to ``.warc.gz`` files in the new directory ``path``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id
    is a ``response`` and the others are ``revisit`` records that reference it. Each archive holds about
    ``archive_megabytes`` of payload. Duplicates are detected by digest, without shuffling payloads.

    A null html is written as an empty payload and a null url as ``about:blank``. Characters that are
    invalid in a URI are percent-encoded. Duplicate rows each get a record. A page with a null id
    is always a response. Other columns are ignored, and empty input produces an empty archive.
    """
    payloads = pages.selectExpr(
        "page_id", "url", "CAST(coalesce(html, '') AS binary) AS payload"
    )
    can_deduplicate = F.col("page_id").isNotNull() & (
        F.length("payload") >= min_revisit_bytes
    )
    payloads = payloads.withColumn(
        "content", F.when(can_deduplicate, F.unhex(F.sha2("payload", 256)))
    )
    originals = (
        payloads.groupBy("content")
        .agg(F.min("page_id").alias("original_id"), F.count("content").alias("pages"))
        .filter("pages > 1")
        .drop("pages")
    )
    builder = _RecordBuilder(
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def serialize_batch(batch):
        columns = (
            batch[name].to_pylist()
            for name in ("page_id", "original_id", "url", "payload")
        )
        members = b"".join(
            compress_gzip_member(record, level)
            for record in map(builder.record, *columns)
        )
        # Drop the trailing zero byte, which the text writer restores as the line separator. Every gzip member
        # under 16 MiB uncompressed ends in a zero byte; a larger one is followed by an empty member.
        return [
            [
                (
                    members
                    if members.endswith(b"\0")
                    else members + compress_gzip_member(b"")
                )[:-1]
            ]
        ]

    annotated_pages = payloads.join(
        broadcast_if_small(originals), "content", "left"
    ).drop("content")
    bundles = map_slices(
        annotated_pages, "payload", serialize_batch, "value binary", _BUNDLE_BYTES
    )
    options = {
        "lineSep": "\0",
        "compression": "none",
        "maxRecordsPerFile": archive_megabytes,
    }
    bundles.selectExpr("CAST(value AS string)").write.options(**options).text(path)
    _rename_archive_files(pages.sparkSession, path)


def scan_archives(
    spark: SparkSession, path: str, max_member_bytes: int = MAX_VALUE_BYTES
) -> DataFrame:
    """Read every plain or gzipped archive under ``path``, returning one row per valid record or corrupt range.

    Each row has its ``archive`` and the byte range ``start`` to ``end``. A corrupt range adds only the
    failed check, in ``damage``. A record adds record_type, record_id, refers_to_id, page_id, url,
    ``payload`` and ``payload_digest`` (base32 SHA-1: computed, or taken from the header for a revisit).
    Missing headers are null, headers and payloads may be of any length, and an empty file yields no rows.

    Each task loads one whole archive at a time, so the largest must fit in executor memory; Spark reads up to 2 GiB.
    """

    def parse_batches(batches):
        for batch in batches:
            for archive, content in zip(batch["path"].to_pylist(), batch["content"]):
                for items in batched(
                    parse_archive(content.as_py(), max_member_bytes), _ROWS_PER_BATCH
                ):
                    yield list(zip(*((archive, *_to_scan_row(item)) for item in items)))

    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    scan_df = map_batches(files.select("path", "content"), parse_batches, _SCAN_SCHEMA)
    return scan_df.withColumn("page_id", F.col("page_id").try_cast("long"))


def get_quarantine_log(scan_df: DataFrame) -> DataFrame:
    """Return the corrupt ranges found by a scan as (archive, start, end, damage)."""
    return scan_df.filter("damage IS NOT NULL").select(
        "archive", "start", "end", "damage"
    )


def resolve_revisits(scan_df: DataFrame, *inherited_columns: str) -> DataFrame:
    """Return a scan's responses and revisits, filling each revisit's ``inherited_columns`` from its response.

    A revisit also gets the response's page id as ``refers_to``. If the response is missing, all of these are null.
    """
    responses = scan_df.filter("record_type = 'response'")
    originals = responses.groupBy(F.col("record_id").alias("refers_to_id")).agg(
        F.min(F.struct("page_id", *inherited_columns)).alias("original")
    )
    revisits = scan_df.filter("record_type = 'revisit'").join(
        settle(originals), "refers_to_id", "left"
    )
    resolved_columns = {name: F.col("original")[name] for name in inherited_columns} | {
        "refers_to": F.col("original.page_id")
    }
    return responses.unionByName(
        revisits.withColumns(resolved_columns).drop("original"),
        allowMissingColumns=True,
    )


@dataclass(frozen=True)
class _RecordBuilder:
    """Builds the records for one run. Ids are derived from content, so task retries produce identical output."""

    date: str

    def record(
        self,
        page_id: int | None,
        original_id: int | None,
        url: str | None,
        payload: bytes,
    ) -> bytes:
        digest = sha1_base32(payload)
        http_headers = _HTTP_HEADER_TEMPLATE % len(payload)
        headers = {
            "WARC-Type": "response",
            "WARC-Record-ID": self._record_id(page_id, digest),
            "WARC-Date": self.date,
            "WARC-Target-URI": quote(url or "about:blank", safe=string.punctuation),
            "WARC-Payload-Digest": f"sha1:{digest}",
            "Content-Type": "application/http; msgtype=response",
        }
        if page_id is not None:
            headers["Page-ID"] = page_id
        if original_id in (None, page_id):
            return serialize_record(headers, http_headers + payload)
        revisit_headers = {
            "WARC-Type": "revisit",
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": self._record_id(original_id, digest),
        }
        return serialize_record(headers | revisit_headers, http_headers)

    def _record_id(self, page_id: int | None, digest: str) -> str:
        return (
            f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{self.date}/{page_id}/{digest}').urn}>"
        )


def _rename_archive_files(spark: SparkSession, path: str) -> None:
    """Rename the text writer's ``.txt`` output files to ``.warc.gz`` so that other tools recognize them."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    fs = hadoop_path(path).getFileSystem(spark._jsc.hadoopConfiguration())
    for source in (status.getPath() for status in fs.listStatus(hadoop_path(path))):
        target = hadoop_path(
            source.getParent(), source.getName().removesuffix(".txt") + ".warc.gz"
        )
        if source.getName().endswith(".txt") and not fs.rename(source, target):
            raise OSError(f"Could not rename {source.toString()}")


def _to_scan_row(item: Record | CorruptRange) -> tuple:
    if isinstance(item, CorruptRange):
        return *item, *[None] * 7
    get_header = item.headers.get
    payload = item.payload
    declared_digest = get_header("warc-payload-digest", "").partition(":")[2] or None
    digest = (
        declared_digest
        if get_header("warc-type") == "revisit"
        else sha1_base32(payload)
    )
    fields = map(
        get_header,
        ("warc-type", "warc-record-id", "warc-refers-to", "page-id", "warc-target-uri"),
    )
    return item.start, item.end, None, *fields, digest, payload
