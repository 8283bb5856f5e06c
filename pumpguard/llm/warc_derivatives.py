"""Derive metadata and plain-text records from archived web responses."""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterator
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpguard.llm.html_text import one_line, read_page

_NAMES = ("record_id", "refers_to", "record_type", "target_uri", "date", "content_type", "block_digest", "source_digest",
          "content", "record")


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _derived(row: dict) -> Iterator[tuple]:
    page, uri = row["payload"] or "", row["target_uri"] or ""
    source = row["payload_digest"] or _digest(page.encode())
    text, title, links = read_page(page)
    fields = [("title", title)] if title is not None else []
    fields += [("source-header", one_line(h)) for h in (row["http_headers"] or "").splitlines() if h.strip()]
    for target in links:
        try:
            fields.append(("outlink", urljoin(uri, target)))
        except ValueError:  # not a valid address; kept as the page has it
            fields.append(("outlink", target))
    described = "".join(f"{k}: {v}\r\n" for k, v in fields)
    for kind, mime, content in (("metadata", "application/warc-fields", described), ("conversion", "text/plain", text)):
        block = content.encode()
        own = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {row["record_id"]}')}>"
        headers = {"WARC-Type": kind, "WARC-Record-ID": own, "WARC-Refers-To": row["record_id"], "WARC-Target-URI": one_line(uri),
                   "WARC-Date": row["date"], "WARC-Block-Digest": _digest(block), "WARC-Source-Payload-Digest": source,
                   "Content-Type": mime, "Content-Length": len(block)}
        head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None) + "\r\n"
        yield (own, row["record_id"], kind, row["target_uri"], row["date"], mime, headers["WARC-Block-Digest"], source, content,
               head.encode() + block + b"\r\n\r\n")


def _derive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low in range(0, batch.num_rows, 500):
            rows = [r for row in batch.slice(low, 500).to_pylist() for r in _derived(row)]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if n == "record" else pa.string()) for n, c in zip(_NAMES, zip(*rows))],
                                             names=list(_NAMES))


def derivative_records(responses: DataFrame) -> DataFrame:
    """A metadata and a conversion record for each response, ready to be written one after the other as a WARC file.

    ``responses`` has the strings ``record_id``, ``target_uri``, ``date``, ``http_headers``, ``payload`` (HTML) and ``payload_digest``. Both
    records name the response in ``refers_to`` and carry its payload digest, computed if it is null. The metadata has the page's
    title, the source's HTTP headers and its links; the conversion has the visible text. ``record`` is the whole record
    in bytes. Record ids follow from the response's, so a repeated run gives the same ones, and repeated rows repeat them. Null
    payloads count as empty pages; other nulls leave their header out. Other columns are ignored.
    """
    named = [F.col(c).cast("string").alias(c) for c in ("record_id", "target_uri", "date", "http_headers", "payload", "payload_digest")]
    return responses.select(*named).mapInArrow(_derive, ", ".join(f"{n} {'binary' if n == 'record' else 'string'}" for n in _NAMES))
