"""Web pages in WARC archives: writing, and reading from start to end.

Every record is a gzip member of its own. Pages with equal payloads of at
least ``REVISIT_BYTES`` are stored once, as the response of the smallest page
id; the others become revisit records, which name that response and keep the
payload's length and digest. The reader needs memory for one chunk, not for a
record: it inflates step by step, follows the content lengths and checks the
digests on the way.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.files import create, open_stream
from ledgerline.llm.tables import saved

REVISIT_BYTES = 100
#: An archive is closed once it has this many bytes.
ARCHIVE_BYTES = 1 << 28
_CHUNK = 1 << 16
_IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE = "urn:page:"


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, response: int | None) -> bytes:
    """One record. ``response`` is the page that has the payload, if not this."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if response is not None else http + payload
    head = {
        "WARC-Type": "response" if response is None else "revisit",
        "WARC-Record-ID": f"<{_PAGE}{'' if page_id is None else page_id}>",
        "WARC-Target-URI": " ".join((url or "").split()),
        "Content-Type": "application/http; msgtype=response",
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Length": len(block),
    }
    if response is not None:
        head |= {"WARC-Refers-To": f"<{_PAGE}{response}>", "WARC-Profile": _IDENTICAL}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v != "")
    squeeze = zlib.compressobj(6, zlib.DEFLATED, 31)
    return squeeze.compress(b"WARC/1.1\r\n" + lines.encode("utf-8", "replace") + b"\r\n" + block + b"\r\n\r\n") + squeeze.flush()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` (null: empty) of all pages to
    archives in ``folder``. Returns their ``uri`` and number of ``records``.

    Rows that repeat a page id and its html are stored alike. Pages without an
    id never hold the response of a page that has one.
    """
    full = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    full = full.withColumn("digest", F.sha2(F.col("html").cast("binary"), 256))
    shared = (
        full.filter(F.octet_length("html") >= REVISIT_BYTES)
        .groupBy("digest").agg(F.min("page_id").alias("response"), F.count(F.lit(1)).alias("n"))
        .filter("n > 1").drop("n")
    )
    marked = full.join(shared, "digest", "left").withColumn(
        "response", F.when(~F.col("response").eqNullSafe(F.col("page_id")), F.col("response"))
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, uri, count, size = None, "", 0, 0
        for batch in batches:
            for page_id, url, html, digest, response in zip(*batch.columns):
                if out is None:
                    (uri, out), count, size = create(folder, ".warc.gz"), 0, 0
                record = _record(page_id.as_py(), url.as_py(), html.as_py().encode("utf-8"), digest.as_py(), response.as_py())
                out.write(record)
                count, size = count + 1, size + len(record)
                if size >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pylist([{"uri": uri, "records": count}], schema)
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pylist([{"uri": uri, "records": count}], schema)

    schema = pa.schema([("uri", pa.string()), ("records", pa.int64())])
    return saved(marked.select("page_id", "url", "html", "digest", "response").mapInArrow(write, "uri string, records long"), "archives")


class _Member:
    """The inflated bytes of one gzip member, in steps."""

    def __init__(self, source, raw: bytes):
        self._source, self.rest, self._inflate, self._ready = source, raw, zlib.decompressobj(31), b""

    def _step(self) -> bytes:
        while not self._inflate.eof:
            self.rest = self.rest or self._source.read(_CHUNK)
            if not self.rest:
                raise ValueError("the archive ends inside a record")
            out = self._inflate.decompress(self.rest, _CHUNK)
            self.rest = self._inflate.unused_data if self._inflate.eof else self._inflate.unconsumed_tail
            if out:
                return out
        return b""

    def until(self, mark: bytes) -> bytes:
        """Everything up to ``mark``, which is skipped."""
        while mark not in self._ready:
            step = self._step()
            if not step:
                raise ValueError("a record has no end of headers")
            self._ready += step
        found, _, self._ready = self._ready.partition(mark)
        return found

    def read(self, n: int) -> Iterator[bytes]:
        """The next ``n`` bytes, in steps."""
        while n:
            step = self._ready or self._step()
            if not step:
                raise ValueError("a record is shorter than its content length")
            yield step[:n]
            step, n = step[n:], n - min(n, len(step))
            self._ready = step

    def close(self) -> bytes:
        """Check the end of the record; returns what was read beyond it."""
        if b"".join(self.read(4)) != b"\r\n\r\n" or self._ready or self._step():
            raise ValueError("a record is longer than its content length")
        return self.rest


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in pairs}


def read_records(source, payloads: bool = False) -> Iterator[dict]:
    """The records of an open archive: header fields by lower-case name,
    ``payload_bytes``, ``payload_digest`` and, if asked for, ``payload``.

    Raises ValueError where the framing or a digest is wrong.
    """
    rest = source.read(_CHUNK)
    while rest:
        member = _Member(source, rest)
        head = _fields(member.until(b"\r\n\r\n"))
        length = int(head["content-length"])
        http = member.until(b"\r\n\r\n") + b"\r\n\r\n"
        block, payload, kept = hashlib.sha256(http), hashlib.sha256(), []
        for step in member.read(length - len(http)):
            block.update(step)
            payload.update(step)
            if payloads:
                kept.append(step)
        rest = member.close() or source.read(_CHUNK)
        stated = head["warc-payload-digest"].removeprefix("sha256:")
        if f"sha256:{block.hexdigest()}" != head["warc-block-digest"] or head["warc-type"] == "response" and payload.hexdigest() != stated:
            raise ValueError(f"a digest is wrong in record {head['warc-record-id']}")
        yield head | {
            "payload_bytes": int(_fields(http[:-4])["content-length"]),
            "payload_digest": stated,
            "payload": b"".join(kept) if payloads else None,
        }


def _page(field: str | None) -> int | None:
    number = (field or "").strip("<>").removeprefix(_PAGE)
    return int(number) if number else None


def read_archives(archives: DataFrame) -> DataFrame:
    """One row for each record of the archives at ``uri``: ``page_id``,
    ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to`` and
    ``url``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch.column(0).to_pylist():
                rows = []
                with open_stream(uri) as source:
                    for x in read_records(source):
                        rows.append({
                            "page_id": _page(x["warc-record-id"]), "payload_bytes": x["payload_bytes"], "payload_digest": x["payload_digest"],
                            "record_type": x["warc-type"], "refers_to": _page(x.get("warc-refers-to")), "url": x.get("warc-target-uri"),
                        })
                        if len(rows) == 10_000:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string())])
    spread = archives.select("uri").repartition(max(1, min(archives.count(), 10_000)))
    return spread.mapInArrow(read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string")
