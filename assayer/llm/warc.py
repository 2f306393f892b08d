"""Write web pages to WARC archives and read archives of any size in parallel.

Records have no back pointers, and a payload may contain anything, including entire archives. A task assigned a byte
range therefore cannot tell where its first record starts. Instead, it lists every candidate record along with the
offset of its successor. The real records are those reachable from offset 0 by following these pointers.
Pointer jumping finds them at two levels: locally within each range, and across ranges using joins, which takes
log n iterations for a file of n ranges. Only offsets are shuffled, never payloads.

Tasks open the files with PyArrow, so the folder must be on a file system accessible to both Spark and PyArrow.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator
from datetime import datetime
from itertools import batched, chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    col,
    concat,
    conv,
    count,
    explode,
    expr,
    format_string,
    inline,
    least,
    length,
    lit,
    lpad,
    regexp_extract,
    sequence,
    sha1,
    substring,
    translate,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from assayer.llm.spans import let
from assayer.llm.texts import sanitize_text
from assayer.llm.warc_records import (
    MAX_HEADER_BYTES,
    ByteRange,
    serialize_record,
    parse_record,
)
from assayer.operators.skew import broadcast_if_small
from assayer.session import configure_session
from assayer.sources.filesystem import Folder, resolve_filesystem
from assayer.sources.scratch import materialize

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")
_RANGE_SCHEMA = "path string, start bigint, stop bigint, size bigint"
_CANDIDATE_SCHEMA = f"{_RANGE_SCHEMA}, offsets array<bigint>, successors array<bigint>, exits array<bigint>"
_RECORD_SCHEMA = "path string, offset bigint, length bigint, fields map<string, string>, payload binary"


def payload_digest(payload: Column) -> Column:
    """Return the payload's SHA-1 digest in uppercase base32. Every ten hex digits map to eight base32 digits."""

    def hex_to_base32(digest: Column) -> Column:
        groups = [
            lpad(conv(substring(digest, start, 10), 16, 32), 8, "0")
            for start in range(1, 41, 10)
        ]
        return translate(
            concat(*groups),
            "0123456789ABCDEFGHIJKLMNOPQRSTUV",
            "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
        )

    return let(sha1(payload), hex_to_base32)


def extract_page_key(record_id: Column) -> Column:
    """Extract the page key from a record ID generated by ``write_pages``."""
    return regexp_extract(record_id, r"^<urn:page:(-?\d+):", 1).try_cast("bigint")


def write_pages(
    pages: DataFrame,
    folder: str,
    as_of: str,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
    revisit_bytes: int = 0,
    compress: bool = True,
) -> None:
    """Write one WARC record per row to archives in a new folder. ``as_of`` is the capture time in UTC.

    Payloads of at least ``revisit_bytes`` are deduplicated: the row with the smallest integer key gets a response
    record and the others get revisit records. Null keys sort last, and duplicate rows produce identical records.
    Null HTML becomes an empty payload and a null URL becomes about:blank. Whitespace in URLs is percent-encoded, and
    URLs too long for a header are truncated.

    Each task writes one archive to a temporary file and renames it on completion, so tasks are safe to retry.
    """
    spark = configure_session(pages.sparkSession)
    target = Folder(spark, folder)
    if target.has(""):
        raise FileExistsError(target.path)
    payload = sanitize_text(html).cast("binary")
    rows = pages.select(
        col(key).cast("bigint").alias("key"),
        col(url).alias("url"),
        payload.alias("payload"),
    )
    rows = rows.withColumn("digest", payload_digest(col("payload")))
    by_digest = rows.where(length("payload") >= revisit_bytes).groupBy("digest")
    duplicates = materialize(
        by_digest.agg(F.min("key").alias("first"), count("*").alias("n")).where("n > 1")
    )
    joined = rows.join(broadcast_if_small(duplicates), "digest", "left")
    original_id = when(
        expr("first IS NOT NULL AND NOT key <=> first"), _record_id("first")
    )
    output_path = target.path
    suffix = ".warc.gz" if compress else ".warc"
    date = f"{datetime.fromisoformat(as_of):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if first_batch := next(batches, None):
            fs, path = resolve_filesystem(output_path)
            temp_path = f"{path}/_draft-{uuid.uuid4().hex}"
            with fs.open_output_stream(
                temp_path, compression=None, buffer_size=1 << 20
            ) as archive:
                for batch in chain([first_batch], batches):
                    for page in zip(*batch.to_pydict().values(), strict=True):
                        archive.write(_build_page_record(*page, date, compress))
            fs.move(
                temp_path, f"{path}/part-{TaskContext.get().partitionId():06d}{suffix}"
            )
        return iter(())

    target.create()
    records = joined.select(
        _record_id("key").alias("id"),
        original_id.alias("original"),
        "url",
        "digest",
        "payload",
    )
    records.mapInArrow(write_partition, "written boolean").write.format("noop").mode(
        "append"
    ).save()


def _record_id(key: str) -> Column:
    return format_string("<urn:page:%s:%s>", key, "digest")


def _build_page_record(
    record_id: str,
    original_id: str | None,
    url: str | None,
    digest: str,
    payload: bytes,
    date: str,
    compress: bool,
) -> bytes:
    target_uri = (url or "about:blank")[: MAX_HEADER_BYTES // 8]
    fields = {
        "WARC-Type": "revisit" if original_id else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": _UNSAFE_IN_URI.sub(
            lambda match: quote(match[0]), target_uri
        ),
        "WARC-Payload-Digest": f"sha1:{digest}",
        **(
            {"WARC-Profile": _REVISIT_PROFILE, "WARC-Refers-To": original_id}
            if original_id
            else {}
        ),
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    return serialize_record(
        fields, http_header if original_id else http_header + payload, compress
    )


def read_records(
    spark: SparkSession, folder: str, range_bytes: int = 1 << 22
) -> DataFrame:
    """Read each record's ``path``, ``offset``, stored ``length``, header ``fields`` (lowercase keys) and ``payload``.

    Record-like data nested inside another record is skipped. If the record chain breaks in a corrupt file, a single
    row with null fields and payload covers the rest of that file. Empty files and folders produce no rows.
    """
    files = (
        spark.read.format("binaryFile")
        .load(folder)
        .select("path", col("length").alias("size"))
        .where("size > 0")
    )
    max_file_size, num_ranges = files.agg(
        F.max("size"), F.sum(ceil(col("size") / range_bytes))
    ).first()
    start = explode(sequence(lit(0), col("size") - 1, lit(range_bytes)))
    range_starts = files.select("path", start.alias("start"), "size")
    num_partitions = min(
        num_ranges or 1,
        max(
            spark.sparkContext.defaultParallelism * 2,
            (num_ranges or 0) * range_bytes >> 26,
        ),
    )
    spans = range_starts.select(
        "path", "start", least(col("start") + range_bytes, "size").alias("stop"), "size"
    )
    candidates = materialize(
        _map_ranges(spans.repartition(num_partitions), _scan_range, _CANDIDATE_SCHEMA)
    )
    entry_offsets = _find_entry_offsets(
        candidates, (((max_file_size or 1) - 1) // range_bytes).bit_length()
    )
    entries = entry_offsets.selectExpr(
        "path", f"offset - offset % {range_bytes} AS start", "offset AS entry"
    )
    reachable_ranges = (
        candidates.drop("exits").join(entries, ["path", "start"]).where("entry < size")
    )
    return _map_ranges(
        reachable_ranges.repartition(num_partitions), _read_range, _RECORD_SCHEMA
    )


def _map_ranges(
    spans: DataFrame, func: Callable[[dict, ByteRange], Iterator[dict]], schema: str
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                (span,) = batch.slice(i, 1).to_pylist()
                fs, path = resolve_filesystem(span["path"])
                with fs.open_input_file(path) as file:
                    for rows in batched(
                        func(span, ByteRange(file, span["start"], span["stop"])), 256
                    ):
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return spans.mapInArrow(process_batches, schema)


def _follow_chains(
    offsets: np.ndarray, successors: np.ndarray, entry_offset: int = -1
) -> tuple[np.ndarray, np.ndarray]:
    """Return where each candidate's chain exits the range or breaks, and a mask of those reachable from the entry."""
    next_index = np.searchsorted(offsets[:-1], successors)
    reachable = offsets == entry_offset
    next_index = np.where(
        offsets[next_index] == successors, next_index, np.arange(len(offsets))
    )
    for _ in range(len(offsets).bit_length()):
        reachable[next_index[reachable]] = True
        next_index = next_index[next_index]
    return successors[next_index], reachable


def _scan_range(span: dict, source: ByteRange) -> Iterator[dict]:
    offsets, successors = (
        np.array(list(source.candidates()), np.int64).reshape(-1, 2).T.copy()
    )
    yield span | {
        "offsets": offsets,
        "successors": successors,
        "exits": _follow_chains(offsets, successors)[0],
    }


def _find_entry_offsets(candidates: DataFrame, num_iterations: int) -> DataFrame:
    """Use pointer jumping to find the first offset in each range that is reachable from the start of the file."""
    pointers = inline(arrays_zip("offsets", "exits")).alias("offset", "onward")
    edges = (
        candidates.select("path", "stop", pointers).where("onward >= stop").drop("stop")
    )
    roots = candidates.where("start = 0").select("path", col("start").alias("offset"))
    nodes = edges.select("path", col("onward").alias("offset")).union(roots).distinct()
    state = nodes.join(edges, ["path", "offset"], "left").withColumn(
        "reached", col("offset") == 0
    )
    for _ in range(num_iterations):
        state = materialize(state)
        reachable = state.where("reached").selectExpr(
            "path", "onward AS offset", "true AS arrived"
        )
        next_hops = state.selectExpr("path", "offset AS onward", "onward AS further")
        joined = state.join(reachable, ["path", "offset"], "left").join(
            next_hops, ["path", "onward"], "left"
        )
        state = joined.selectExpr(
            "path",
            "offset",
            "further AS onward",
            "reached OR arrived IS NOT NULL AS reached",
        )
    return state.where("reached")


def _read_range(span: dict, source: ByteRange) -> Iterator[dict]:
    offsets = np.array(span["offsets"], np.int64)
    successors = np.array(span["successors"], np.int64)
    _, reachable = _follow_chains(offsets, successors, end := span["entry"])
    for offset, end in zip(
        offsets[reachable].tolist(), successors[reachable].tolist(), strict=True
    ):
        fields, payload = parse_record(source.record(offset, end))
        yield {
            "path": span["path"],
            "offset": offset,
            "length": end - offset,
            "fields": fields,
            "payload": payload,
        }
    if end < span["stop"]:
        yield {"path": span["path"], "offset": end, "length": span["size"] - end}
