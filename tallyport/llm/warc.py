"""Indexed web archives (WARC 1.1) that support reading selected records without a full scan.

An archive folder contains ``records/*.warc.gz``, where each record is a separate gzip member, and ``index``,
a Parquet table with the file, offset, length, URL and payload digest of every record.
"""

from __future__ import annotations

import gzip
import hashlib
import string
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    length,
    lit,
    make_valid_utf8,
    sha1,
    sha2,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyport.functions.names import quoted_col
from tallyport.llm.batches import iter_batch_slices
from tallyport.llm.frames import utf8_bytes
from tallyport.scaling.joins import Lookup
from tallyport.sources.store import Store
from tallyport.sources.tables import read_parquet

_METADATA_FIELDS = {
    "page_id": pa.int64(),
    "url": pa.string(),
    "record_type": pa.string(),
    "refers_to": pa.int64(),
    "payload_bytes": pa.int64(),
    "payload_digest": pa.string(),
}
_INDEX_SCHEMA = pa.schema(
    {
        **_METADATA_FIELDS,
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema({**_METADATA_FIELDS, "payload": pa.binary()})

# WARC profile for a revisit record whose payload digest matches that of an earlier record.
_SAME_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BLANK_LINE = b"\r\n\r\n"

# Records that start in the same byte range of this size are read by one task. Also the target output batch size.
_RANGE_BYTES = 8 * 2**20


class WebArchive:
    """An indexed WARC archive stored in ``folder``, which must be accessible from every executor."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._store = Store(spark, folder)

    def write(
        self,
        pages: DataFrame,
        page_id_col: str = "page_id",
        url_col: str = "url",
        html_col: str = "html",
        min_revisit_bytes: int = 1000,
        file_bytes: int = 128 * 2**20,
        captured_at: datetime | None = None,
    ) -> None:
        """Write one record per page to files of about ``file_bytes``, plus the index. The archive must be new.

        Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is
        written as a response and the rest as revisits of it. Rows tied on that id are all responses, and a page
        with a null id becomes a revisit of a duplicate that has an id. Null HTML is written as an empty payload.
        URLs are stored as is in the index and percent-encoded in headers, where a missing URL becomes
        ``about:blank``. Pages are never split across records. Other columns are not archived, and empty input
        produces an empty index.

        File names are content-addressed and the index is committed last, so a task retry can never leave
        the index pointing at the wrong bytes.
        """
        store = Store.writable(self._spark, self._store.folder)
        warc_date = (
            (captured_at or datetime.now())
            .astimezone(timezone.utc)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        captures = pages.select(
            quoted_col(page_id_col).cast("long").alias("page_id"),
            make_valid_utf8(quoted_col(url_col)).alias("url"),
            utf8_bytes(quoted_col(html_col)).alias("payload"),
        )

        def write_warc_file(buffer: bytearray, entries: list[dict]) -> pa.RecordBatch:
            path = f"records/{TaskContext.get().partitionId():05}-{hashlib.sha256(buffer).hexdigest()[:24]}.warc.gz"
            store.write(path, buffer)
            return pa.RecordBatch.from_pylist(
                [{**entry, "file": path} for entry in entries], _INDEX_SCHEMA
            )

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            buffer, entries = bytearray(), []
            for chunk in (
                batch[rows]
                for batch in batches
                for rows in iter_batch_slices(batch["payload"])
            ):
                for page in chunk.to_pylist():
                    gzip_member = gzip.compress(
                        _format_record(page, warc_date), compresslevel=4, mtime=0
                    )
                    del page["payload"]
                    entries.append(
                        {**page, "offset": len(buffer), "length": len(gzip_member)}
                    )
                    buffer += gzip_member
                    if len(buffer) >= file_bytes:
                        yield write_warc_file(buffer, entries)
                        buffer, entries = bytearray(), []
            if entries:
                yield write_warc_file(buffer, entries)

        index = _as_records(captures, min_revisit_bytes).mapInArrow(
            write_partition, from_arrow_schema(_INDEX_SCHEMA)
        )
        index.write.parquet(f"{store.folder}/index")

    def index(self) -> DataFrame:
        """Return one row per record: the metadata columns of ``read``, plus ``file``, ``offset`` and ``length``."""
        return read_parquet(self._spark, f"{self._store.folder}/index")

    def read(
        self, selected: DataFrame | None = None, max_gap: int = 64 * 2**10
    ) -> DataFrame:
        """Read the records for the ``selected`` index rows, or all records by default.

        Returns ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_bytes``, ``payload_digest`` and
        ``payload``. A revisit has the size and digest of the original payload, and a null ``payload``.
        Records at most ``max_gap`` bytes apart are fetched in one request. A corrupt record raises an error.
        """
        store = self._store

        def fetch_records(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            entries = pa.Table.from_batches(batches).sort_by("offset").to_pylist()
            records, buffered_bytes = [], 0
            with store.open(entries[0]["file"]) as file:
                for start, end, range_entries in coalesce_ranges(entries, max_gap):
                    data = file.read_at(end - start, start)
                    for entry in range_entries:
                        relative_offset = entry["offset"] - start
                        record = gzip.decompress(
                            data[relative_offset : relative_offset + entry["length"]]
                        )
                        records.append(_parse_record(record, entry))
                        if (
                            buffered_bytes := buffered_bytes + len(record)
                        ) >= _RANGE_BYTES:
                            yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                            records, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)

        entries = (self.index() if selected is None else selected).select(
            "file",
            "offset",
            "length",
            "url",
            "payload_digest",
            expr(f"offset div {_RANGE_BYTES} as stretch"),
        )
        return entries.groupBy("file", "stretch").applyInArrow(
            fetch_records, from_arrow_schema(_RECORD_SCHEMA)
        )

    def read_pages(self, where: Column | str = "true") -> DataFrame:
        """Like ``read`` for the index rows matching ``where``, but resolve each revisit to its original payload."""
        selected = self.index().where(where)
        join_keys = ["refers_to", "payload_digest"]
        revisit_targets = Lookup(
            selected.where("record_type = 'revisit'").select(*join_keys).distinct(),
            join_keys,
        )
        responses = (
            self.index()
            .where("record_type = 'response'")
            .withColumn("refers_to", col("page_id"))
        )
        payloads = self.read(
            revisit_targets.matching(responses).dropDuplicates(join_keys)
        ).selectExpr("page_id as refers_to", "payload_digest", "payload as revisited")
        records = Lookup(payloads, join_keys).attach(self.read(selected), how="left")
        return records.withColumn("payload", coalesce("payload", "revisited")).drop(
            "revisited"
        )


def coalesce_ranges(
    entries: list[dict], max_gap: int
) -> Iterator[tuple[int, int, list[dict]]]:
    """Merge offset-sorted index entries at most ``max_gap`` bytes apart into ``(start, end, entries)`` ranges."""
    range_entries, end = [], 0
    for entry in entries:
        if range_entries and entry["offset"] - end > max_gap:
            yield range_entries[0]["offset"], end, range_entries
            range_entries = []
        range_entries.append(entry)
        end = entry["offset"] + entry["length"]
    if range_entries:
        yield range_entries[0]["offset"], end, range_entries


def _as_records(captures: DataFrame, min_revisit_bytes: int) -> DataFrame:
    # Archive tools expect SHA-1 digests, but SHA-1 is not collision-resistant, so deduplicate on SHA-256.
    is_large = length("payload") >= min_revisit_bytes
    hashed = captures.withColumn("content", when(is_large, unhex(sha2("payload", 256))))
    counts = (
        hashed.where(is_large)
        .groupBy("content")
        .agg(F.max("page_id").alias("original"), count("*").alias("n"))
    )
    joined = Lookup(counts.where("n > 1").drop("n"), ["content"]).attach(
        hashed, how="left"
    )

    is_revisit = isnotnull("original") & ~col("original").eqNullSafe(col("page_id"))
    return joined.select(
        "page_id",
        "url",
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        when(is_revisit, col("original")).alias("refers_to"),
        length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        when(is_revisit, lit(b"")).otherwise(col("payload")).alias("payload"),
    )


def _format_record(page: dict, warc_date: str) -> bytes:
    def make_record_id(page_id: int | None) -> str:
        name = f"page:{page_id}:{page['payload_digest']}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": page["payload_bytes"],
    }
    block = _format_header("HTTP/1.1 200 OK", http_headers) + page["payload"]
    is_revisit = page["record_type"] == "revisit"
    fields = {
        "WARC-Type": page["record_type"],
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{page['payload_digest']}",
        "WARC-Profile": _SAME_PAYLOAD_PROFILE if is_revisit else None,
        "WARC-Refers-To": make_record_id(page["refers_to"]) if is_revisit else None,
        "Page-ID": page["page_id"],
        "Refers-To-Page-ID": page["refers_to"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_header("WARC/1.1", fields) + block + _BLANK_LINE


def _parse_record(record: bytes, entry: dict) -> dict:
    fields, body = _parse_header(record)
    http_headers, payload = _parse_header(body[: int(fields["Content-Length"])])
    is_revisit = fields["WARC-Type"] == "revisit"
    digest = (
        fields["WARC-Payload-Digest"].removeprefix("sha1:")
        if is_revisit
        else hashlib.sha1(payload).hexdigest()
    )
    if digest != entry["payload_digest"]:
        raise ValueError(
            f"The record at offset {entry['offset']} of {entry['file']} does not match its digest."
        )
    return {
        "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
        "url": entry["url"],
        "record_type": fields["WARC-Type"],
        "refers_to": int(fields["Refers-To-Page-ID"]) if is_revisit else None,
        "payload_bytes": (
            int(http_headers["Content-Length"]) if is_revisit else len(payload)
        ),
        "payload_digest": digest,
        "payload": None if is_revisit else payload,
    }


def _format_header(start_line: str, fields: dict) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _parse_header(data: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = data.partition(_BLANK_LINE)
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body
