"""Write web pages as WARC archives, and read archives of any size in parallel.

A task that starts in the middle of a file cannot distinguish a real record from one embedded in a
payload, so the reader verifies the chain of record boundaries:

1. Each file split emits every offset that parses as a record, along with the next offset.
2. Pointer jumping, first within each split and then across splits, finds the candidates that are
   reachable from the start of the file. Only those are real records.
3. Each split reads its records, starting from its first reachable offset.

Tasks open the files through Arrow, so the folder must be on storage accessible to all executors.
"""

import io
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat_ws,
    explode,
    lit,
    make_valid_utf8,
    sequence,
    sha2,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coldframe.llm import warc_records as records
from coldframe.llm.grouping import with_group_aggregates
from coldframe.llm.staging import Stage, staging, stored
from coldframe.llm.stores import resolve_filesystem
from coldframe.sources.files import exists, resolve_hadoop_path, move, working_folder

PAGE_ID_FIELD = "WARC-Page-ID"
# Placeholder for a missing URL (W3C, CSS Values and Units).
NO_URL = "about:invalid"

SPLIT_BYTES = 2 << 20
RECORDS_SCHEMA = (
    "path string, offset long, record_id string, record_type string, page_id long, url string, "
    "refers_to_record string, payload binary, payload_digest string"
)

_PAGE_KEY = ("page_id", "content")
_TASK_BYTES = 128 << 20
_BATCH_BYTES = 4 << 20
_ROW_BYTES = 512
_BUFFER_BYTES = 1 << 20


def write_archives(
    pages: DataFrame,
    folder: str,
    compress: bool = True,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> None:
    """Write a WARC record for each row of ``pages`` to a new folder, one archive per task.

    The payload is ``html`` encoded as UTF-8, with null treated as empty. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the largest ``page_id`` gets a response
    record, and the others get revisit records. Null IDs sort lowest, and all rows tied for the
    largest ID are responses. Spaces and control characters in ``url`` are percent-encoded.
    The folder must not already exist, and only appears once the write is complete.
    """
    spark = pages.sparkSession
    folder = folder.rstrip("/")
    if exists(spark, folder):
        raise FileExistsError(folder)
    date = (
        (captured_at or datetime.now()).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = coalesce("html", lit("")).cast("binary").alias("payload")
    url = make_valid_utf8("url").alias("url")
    pages = pages.select(col("page_id").cast("long"), url, payload)
    pages = pages.withColumn("content", sha2("payload", 256)).alias("page")

    with staging("warc") as stage, working_folder(
        spark, folder.rpartition("/")[0], "_warc"
    ) as tmp_dir:
        candidates = stage(
            pages.where(F.length("payload") >= min_revisit_bytes).drop("payload")
        )
        max_page_agg = (F.max, struct("page_id", "url"))
        grouped = with_group_aggregates(
            candidates, ["content"], "page_id", original=max_page_agg
        )
        duplicates = grouped.where(~col("page_id").eqNullSafe(col("original.page_id")))
        revisits = stage(duplicates.drop("url").distinct()).alias("revisit")
        join_cond = [
            col(f"page.{key}").eqNullSafe(col(f"revisit.{key}")) for key in _PAGE_KEY
        ]
        output_df = pages.join(revisits, join_cond, "left").select("page.*", "original")

        fs, tmp_path = resolve_hadoop_path(spark, tmp_dir)
        fs.mkdirs(tmp_path)
        tmp_uri = fs.makeQualified(tmp_path).toString()
        counts = output_df.mapInArrow(
            lambda batches: _write_archive(batches, tmp_uri, date, compress), "n long"
        )
        counts.write.format("noop").mode("append").save()
        move(spark, tmp_dir, folder)


def read_archives(
    spark: SparkSession, folder: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read a folder's ``.warc`` and ``.warc.gz`` files into one ``RECORDS_SCHEMA`` row per record.

    ``payload`` and its digest reflect the record's own content, so a revisit's payload is empty.
    Missing fields are null. If the record chain breaks before the end of an archive, as in a
    truncated or corrupt file, the read fails with an error that includes the path and offset.
    """
    reader = spark.read.options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    files = (
        reader.format("binaryFile")
        .load(folder)
        .select("path", "length")
        .where("length > 0")
    )
    n_splits = ceil(col("length") / split_bytes)
    max_splits, total_splits = files.agg(
        zeroifnull(F.max(n_splits)), zeroifnull(F.sum(n_splits))
    ).first()
    parallelism = spark.sparkContext.defaultParallelism
    n_partitions = max(
        min(total_splits, 2 * parallelism), total_splits * split_bytes // _TASK_BYTES, 1
    )

    split_starts = sequence(lit(0), col("length") - 1, lit(split_bytes))
    splits = files.select("path", explode(split_starts).alias("start"))
    with staging("warc") as stage:
        links = splits.repartition(n_partitions).mapInArrow(
            lambda batches: _find_offset_links(batches, split_bytes),
            "path string, offset long, target long",
        )
        file_starts = files.select("path", lit(0).cast("long").alias("offset"))
        entry_offsets = stored(
            _find_reachable_offsets(file_starts, stage(links), max_splits, stage),
            "warc-entries",
        )
    schema = to_arrow_schema(StructType.fromDDL(RECORDS_SCHEMA))
    entry_offsets = entry_offsets.repartition(n_partitions)
    return entry_offsets.mapInArrow(
        lambda batches: _read(batches, split_bytes, schema), RECORDS_SCHEMA
    )


def resolve_revisits(records_df: DataFrame) -> DataFrame:
    """Return the full payload's size and digest for each record from :func:`read_archives`.

    Columns: ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``url``, and
    ``refers_to`` (the page a revisit references). If the referenced response is missing, the
    columns derived from it are null.
    """
    is_revisit = col("record_type").eqNullSafe("revisit")
    size = F.length("payload").cast("long").alias("payload_bytes")
    payload_info = when(~is_revisit, struct("page_id", size, "payload_digest")).alias(
        "own"
    )
    location = concat_ws("@", "path", "offset")
    group_key = coalesce(
        when(is_revisit, col("refers_to_record")), "record_id", location
    )
    projected = records_df.select(
        "page_id",
        "record_type",
        "url",
        "offset",
        payload_info,
        group_key.alias("holder"),
    )
    resolved = with_group_aggregates(
        stored(projected, "warc"), ["holder"], "offset", full=(F.max, "own")
    )
    return resolved.withColumn("full", coalesce("own", "full")).select(
        "page_id",
        "full.payload_bytes",
        "full.payload_digest",
        "record_type",
        when(is_revisit, col("full.page_id")).alias("refers_to"),
        "url",
    )


def _target_uri(url: str | None) -> str:
    return (
        NO_URL
        if url is None
        else re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)
    )


def _record_id(page: dict, content_hash: str) -> str:
    name = repr((page["page_id"], page["url"], content_hash))
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"


def _format_page_record(page: dict, date: str, compress: bool) -> bytes:
    payload = page["payload"]
    original = page["original"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, page["content"]),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        PAGE_ID_FIELD: page["page_id"],
        "WARC-Payload-Digest": f"sha1:{records.payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = records.format_http_headers(len(payload))
    if not original:
        return records.format_record(fields, http_headers + payload, compress)
    revisit_fields = {
        "WARC-Profile": records.REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original, page["content"]),
        "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
    }
    return records.format_record(fields | revisit_fields, http_headers, compress)


def _write_archive(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, compress: bool
) -> Iterator[pa.RecordBatch]:
    """Write one archive to a hidden temporary file and rename it, so task retries overwrite it."""
    if (first_batch := next(batches, None)) is None:
        return
    fs, root = resolve_filesystem(folder)
    tmp_path = f"{root}/_{uuid.uuid4().hex}"
    with fs.open_output_stream(tmp_path, buffer_size=_BUFFER_BYTES) as sink:
        for batch in chain([first_batch], batches):
            for page in batch.to_pylist():
                sink.write(_format_page_record(page, date, compress))
            yield pa.record_batch({"n": [len(batch)]})
    suffix = "warc.gz" if compress else "warc"
    fs.move(tmp_path, f"{root}/part-{TaskContext.get().partitionId():05d}.{suffix}")


@contextmanager
def _open_at_offset(path: str, offset: int) -> Iterator[io.BufferedReader]:
    fs, fs_path = resolve_filesystem(path)
    with fs.open_input_file(fs_path) as file:
        yield io.BufferedReader(_RangeReader(file, offset), _BUFFER_BYTES)


class _RangeReader(io.RawIOBase):
    """Seekable reader for any filesystem. Reads past EOF return no data instead of raising."""

    def __init__(self, file: pa.NativeFile, position: int):
        self.file = file
        self.size = file.size()
        self.position = position

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        self.position = offset + (0, self.position, self.size)[whence]
        return self.position

    def readinto(self, buffer: memoryview) -> int:
        data = self.file.read_at(len(buffer), min(self.position, self.size))
        buffer[: len(data)] = data
        self.position += len(data)
        return len(data)


def _find_offset_links(
    batches: Iterator[pa.RecordBatch], split_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Link each candidate to the first offset in its chain that is not a candidate in its split."""
    for split in chain.from_iterable(batch.to_pylist() for batch in batches):
        with _open_at_offset(split["path"], split["start"]) as stream:
            candidates = sorted(
                _find_candidate_offsets(stream, split["start"], split_bytes)
            )
        offsets, next_offsets = np.array(candidates, np.int64).reshape(-1, 2).T
        has_next = np.isin(next_offsets, offsets)
        tail_idx = np.where(
            has_next, np.searchsorted(offsets, next_offsets), np.arange(len(offsets))
        )
        for _ in range(len(offsets).bit_length()):
            tail_idx = tail_idx[tail_idx]
        paths = pa.repeat(split["path"], len(offsets))
        yield pa.record_batch(
            {"path": paths, "offset": offsets, "target": next_offsets[tail_idx]}
        )


def _find_candidate_offsets(
    stream: io.BufferedReader, start: int, length: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(offset, next_offset)`` for each offset in a split where a complete record parses."""
    data = stream.read(length + len(records.PLAIN_MAGIC))
    for magic in (records.PLAIN_MAGIC, records.GZIP_MAGIC):
        for match in re.compile(re.escape(magic)).finditer(
            data, 0, length + len(magic) - 1
        ):
            offset = stream.seek(start + match.start())
            with suppress(records.InvalidRecordError):
                records.read_record(stream, with_block=False)
                yield offset, stream.tell()


def _find_reachable_offsets(
    file_starts: DataFrame, links: DataFrame, max_splits: int, stage: Stage
) -> DataFrame:
    """Return the offsets reachable from ``file_starts``, doubling the jump distance each round."""
    targets = links.select("path", col("target").alias("offset"))
    nodes = links.join(
        file_starts.union(targets).distinct(), ["path", "offset"], "semi"
    )
    nodes = nodes.withColumn("reached", col("offset") == 0).withColumn(
        "jump", col("target")
    )
    for _ in range(max(max_splits - 1, 0).bit_length()):
        next_jumps = nodes.select(
            "path", col("offset").alias("jump"), col("jump").alias("further")
        )
        reached_offsets = nodes.where("reached").select(
            "path", col("jump").alias("offset")
        )
        nodes = stage(
            nodes.join(next_jumps, ["path", "jump"], "left")
            .join(
                reached_offsets.withColumn("landed", lit(True)),
                ["path", "offset"],
                "left",
            )
            .withColumn("reached", coalesce("landed", "reached"))
            .select("path", "offset", "target", "reached", col("further").alias("jump"))
        )
    # Keep targets that are not candidates, so the read step reports the broken chain.
    return file_starts.union(nodes.where("reached").select("path", "target"))


def _read(
    batches: Iterator[pa.RecordBatch], split_bytes: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows, n_bytes = [], 0
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        for row in _read_split_records(entry["path"], entry["offset"], split_bytes):
            rows.append(row)
            n_bytes += len(row["payload"]) + _ROW_BYTES
            if n_bytes > _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _read_split_records(
    path: str, entry_offset: int, split_bytes: int
) -> Iterator[dict]:
    """Yield the records that start between ``entry_offset`` and the end of its split."""
    with _open_at_offset(path, entry_offset) as stream:
        end = min((entry_offset // split_bytes + 1) * split_bytes, stream.raw.size)
        while (offset := stream.tell()) < end:
            try:
                fields, block = records.read_record(stream)
            except records.InvalidRecordError as error:
                raise ValueError(
                    f"{path} is damaged at offset {offset}: {error}"
                ) from error
            payload = records.extract_payload(fields, block)
            page_id, url = fields.get(PAGE_ID_FIELD.lower()), fields.get(
                "warc-target-uri"
            )
            yield {
                "path": path,
                "offset": offset,
                "record_id": fields.get("warc-record-id"),
                "record_type": fields.get("warc-type"),
                "page_id": int(page_id) if page_id else None,
                "url": None if url == NO_URL else url,
                "refers_to_record": fields.get("warc-refers-to"),
                "payload": payload,
                "payload_digest": records.payload_digest(payload),
            }
