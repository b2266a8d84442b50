"""Write pages to WARC archives and read archives into a DataFrame.

Each task streams whole files, holding one batch of records in memory regardless of file size.
Shared payloads are stored once, with duplicates written as short `revisit` records. Tasks access
files through Arrow's file systems: a shared mount, HDFS, S3, GCS or Azure.
"""

import io
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    get,
    length,
    lit,
    nvl2,
    sha1,
    struct,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from edgewright.llm.expressions import null_to_empty
from edgewright.llm.warc_records import encode_record, labelled_digest, read_records
from edgewright.runtime import files
from edgewright.runtime.jobs import JobError
from edgewright.runtime.scratch import materialize, scratch_scope
from edgewright.runtime.skew import join_lookup

# Below this payload size, a revisit record saves negligible space.
MIN_REVISIT_BYTES = 1000

RECORD_SCHEMA = (
    "archive string, offset bigint, status string, headers map<string, string>, "
    "payload_bytes bigint, payload_digest string, payload binary"
)

UNKNOWN_TIME = datetime(1970, 1, 1, tzinfo=UTC)
UNKNOWN_URL = "about:blank"

# The standard WARC profile for revisits with an identical payload.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_BUFFER_BYTES = 1 << 20
_BATCH_BYTES = 1 << 22


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime = UNKNOWN_TIME,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Write one record per row (`page_id`, `url`, `html`) to a new folder, one file per partition.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the highest ID is
    written as a response and the rest as revisits. Rows tied for that ID (including duplicates) and
    rows with a null ID are all responses. Null HTML becomes an empty payload, and payloads are never
    truncated. A null URL becomes UNKNOWN_URL; spaces and control characters are percent-encoded.
    Extra columns are ignored, and empty input produces no archives. `_SUCCESS` is written last.
    """
    spark = pages.sparkSession
    if files.list_names(spark, folder):
        raise JobError(f"Could not write archives: {folder} is not empty")
    file_system, location = files.resolve_path(spark, folder)
    file_system.mkdirs(location)
    uri = file_system.makeQualified(location).toUri().toASCIIString()
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        _write_partition(uri, (_encode_page(row, date) for row in rows))
        return iter(())

    with scratch_scope():
        written = _with_revisit_targets(pages, min_revisit_bytes).mapInArrow(
            write, "archive string"
        )
        written.write.format("noop").mode("append").save()
    files.write_text(spark, f"{folder}/_SUCCESS", "")


def _with_revisit_targets(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page's payload and, for revisits, the `original` page it refers to.

    Grouping uses digests rather than full payloads. The join key is a cheap hash, and only pages
    that match on it are then verified by digest.
    """
    rows = pages.select(
        "page_id", "url", null_to_empty("html").cast("binary").alias("payload")
    )
    rows = rows.withColumn("quick_hash", xxhash64("payload"))
    digest = unhex(sha1("payload"))
    eligible = rows.where(length("payload") >= min_revisit_bytes).dropna(
        subset="page_id"
    )
    groups = eligible.groupBy("quick_hash", digest.alias("digest")).agg(
        F.max(struct("page_id", "url")).alias("page"), count("*").alias("n_pages")
    )
    duplicates = groups.where("n_pages > 1").groupBy("quick_hash")
    lookup = materialize(
        duplicates.agg(collect_list(struct("digest", "page")).alias("found"))
    )
    originals = F.filter(
        "found",
        lambda x: (x["page"]["page_id"] > col("page_id")) & (x["digest"] == digest),
    )
    joined = join_lookup(rows, lookup, "quick_hash", "left")
    return joined.select(
        "page_id", "url", "payload", get(originals["page"], 0).alias("original")
    )


def _encode_page(page: dict, date: str) -> bytes:
    payload = page["payload"]
    original = page["original"]
    digest = labelled_digest(payload)

    def get_target_uri(row: dict) -> str:
        return re.sub(
            r"[\x00-\x20\x7f]", lambda match: quote(match[0]), row["url"] or UNKNOWN_URL
        )

    def get_record_id(row: dict) -> str:
        name = f"{get_target_uri(row)} {date} {row['page_id']} {digest}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": get_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": get_target_uri(page),
        "WARC-Payload-Digest": digest,
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = _HTTP_HEADER_TEMPLATE.format(len(payload)).encode()
    if not original:
        return encode_record(headers, http_headers + payload)
    revisit_headers = {
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": get_record_id(original),
        "WARC-Refers-To-Target-URI": get_target_uri(original),
        "WARC-Refers-To-Date": date,
    }
    return encode_record(headers | revisit_headers, http_headers)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    escaped = quote(re.sub(r"^s3[an]:", "s3:", uri), safe="%/:@")
    return fs.FileSystem.from_uri(escaped)


def _write_partition(folder_uri: str, records: Iterator[bytes]) -> None:
    """Write to a hidden temporary file and then rename it, so task retries are idempotent."""
    if (first := next(records, None)) is None:
        return
    task = TaskContext.get()
    file_system, folder = _resolve_filesystem(folder_uri)
    temp_path = f"{folder}/_attempt-{task.taskAttemptId()}"
    with file_system.open_output_stream(temp_path, None, _BUFFER_BYTES) as stream:
        stream.writelines(chain([first], records))
    file_system.move(temp_path, f"{folder}/part-{task.partitionId():06d}.warc.gz")


def read_archives(
    spark: SparkSession, path: str, with_payload: bool = True
) -> DataFrame:
    """Read the `.warc.gz` files at `path` into a DataFrame with one RECORD_SCHEMA row per record.

    `payload` is the block without its HTTP headers, and `payload_digest` is lowercase hex. Revisits
    have a digest but no payload. `status` is `ok` or an error code: `bad_gzip`, `truncated`,
    `bad_header`, `bad_length`, `bad_block_digest` or `bad_payload_digest`. Corrupt records have no
    payload and do not stop the read. With `with_payload=False`, records of any size are streamed.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, n_bytes = [], 0
        for uri in (uri for batch in batches for uri in batch["uri"].to_pylist()):
            file_system, location = _resolve_filesystem(uri)
            with io.BufferedReader(
                file_system.open_input_file(location), _BUFFER_BYTES
            ) as source:
                for record in read_records(source, with_payload):
                    rows.append({"archive": uri, **vars(record)})
                    n_bytes += len(record.payload or b"") + sum(
                        map(len, record.headers.values())
                    )
                    if n_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    archives = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(path)
    )
    return archives.select(col("_metadata.file_path").alias("uri")).mapInArrow(
        read, RECORD_SCHEMA
    )


def build_page_index(records: DataFrame) -> DataFrame:
    """Build a page index from `read_archives` output, joining revisits to their originals.

    `payload_bytes` and `payload_digest` describe the full payload, and `refers_to` is the page that
    stores it. If that record is missing or corrupt, the revisit's status is `missing_original`.
    """
    headers = col("headers")
    index = materialize(
        records.select(
            headers["page-id"].try_cast("bigint").alias("page_id"),
            headers["warc-type"].alias("record_type"),
            coalesce(headers["warc-refers-to"], headers["warc-record-id"]).alias(
                "holder"
            ),
            "payload_bytes",
            "payload_digest",
            "status",
        )
    )
    originals = index.where("record_type = 'response' AND status = 'ok'").selectExpr(
        "holder", "payload_digest", "page_id AS refers_to", "payload_bytes"
    )
    is_revisit = col("record_type").eqNullSafe("revisit") & (col("status") == "ok")
    revisits = join_lookup(
        index.where(is_revisit).drop("payload_bytes"),
        originals.distinct(),
        ["holder", "payload_digest"],
        "left",
    ).withColumn("status", nvl2("payload_bytes", "status", lit("missing_original")))
    pages = index.where(~is_revisit).unionByName(revisits, allowMissingColumns=True)
    return pages.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "status",
    )
