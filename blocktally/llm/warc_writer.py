"""Write web pages as WARC archives, deduplicating identical payloads."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blocktally.llm.batches import limit_arrow_batch_size
from blocktally.llm.task_files import new_file
from blocktally.llm.warc_format import serialize_record
from blocktally.operators.joins import Lookup
from blocktally.storage import Folder

# WARC extension header that stores the page id.
PAGE_ID_FIELD = "WARC-Page-ID"

# Standard WARC profile for a revisit record whose payload is identical to that of an earlier record.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"


def write_warc(
    pages_df: DataFrame,
    folder: str,
    *,
    compressed: bool = True,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
) -> int:
    """Write one record per page to a new ``folder``, one archive per partition, and return the record count.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is written as a
    ``response`` and its duplicates as ``revisit`` records that refer to it. All other pages are responses. Payloads
    may be binary or text; text is encoded as UTF-8. ``captured_at`` sets the record date and defaults to now.

    Null payloads are written as empty, and payloads are never truncated. Null URLs become ``about:blank``. A page with
    a null id is always a response and is never referenced by a revisit. Duplicate rows are each written, with the same
    record id. Other columns are not read. Empty input produces a folder with no archives. The ``_SUCCESS`` marker is
    written once all archives are complete.
    """
    spark = pages_df.sparkSession
    output_folder = Folder(spark, folder).create()
    normalized_df = pages_df.select(
        F.col(id_column).alias("id"),
        F.coalesce(
            F.make_valid_utf8(F.col(url_column).cast("string")), F.lit("about:blank")
        ).alias("url"),
        F.coalesce(F.col(payload_column).cast("binary"), F.lit(b"")).alias("payload"),
    ).selectExpr("*", "length(payload) AS length", "sha2(payload, 256) AS digest")
    originals_lookup = Lookup(
        normalized_df.filter(F.col("length") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("id").alias("original"), F.count("*").alias("pages"))
        .filter("pages > 1")
    )
    records_df = originals_lookup.join(normalized_df, ["digest"], "left").selectExpr(
        "string(id) AS id",
        "url",
        "length",
        "digest",
        "if(id > original, string(original), NULL) AS original",
        "if(id > original, X'', payload) AS payload",
    )
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    limit_arrow_batch_size(spark)
    counts_df = records_df.mapInArrow(
        partial(_write_archive, output_folder.uri, date, compressed), "records long"
    )
    record_count = counts_df.agg(F.sum("records")).first()[0] or 0
    output_folder.write_json("_SUCCESS", {"records": record_count})
    return record_count


def _write_archive(
    folder: str, date: str, compressed: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    first_batch, record_count = next(batches, None), 0
    if first_batch is None:
        return
    with new_file(
        f"{folder}/part-{TaskContext.get().partitionId():06d}.warc{'.gz' * compressed}"
    ) as archive:
        for batch in chain([first_batch], batches):
            record_count += len(batch)
            for page in batch.to_pylist():
                block = (
                    _HTTP_HEADER_TEMPLATE.format(page["length"]).encode()
                    + page["payload"]
                )
                archive.write(
                    serialize_record(
                        _build_header_fields(page, date), block, compressed
                    )
                )
    yield pa.record_batch({"records": [record_count]})


def _build_header_fields(page: dict, date: str) -> dict[str, str | None]:
    is_revisit = page["original"] is not None
    return {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(page["id"], page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": page["url"],
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            _make_record_id(page["original"], page["digest"]) if is_revisit else None
        ),
        PAGE_ID_FIELD: page["id"],
        "Content-Type": "application/http; msgtype=response",
    }


def _make_record_id(page_id: str | None, digest: str) -> str:
    """Return a deterministic record id, so that a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{digest} {page_id!r}').urn}>"
