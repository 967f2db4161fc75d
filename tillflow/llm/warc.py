"""WARC archives: writing, normalising whole-file gzip streams, and reading by offset.

Crawls are often stored as one gzip stream a file, which can only be read from its
start.  ``normalise_archives`` inflates such a file once, writes every record as a gzip
member of its own, and keeps an index of their offsets, after which ``read_records``
fetches any record by itself.

Files go through ``pyarrow.fs``, so folders may lie in any store it knows.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.spread import join_spread
from tillflow.session import new_work_dir, ship_package

_CHUNK = 1 << 20
_END = b"\r\n\r\n"
_INDEX = "file string, offset long, length long, record_type string"


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri)


def _record_uri(page_id: int | None, row: int) -> str:
    """Identity of a record; rows that repeat a page id differ in their row."""
    return f"<urn:page:{'' if page_id is None else page_id}:{row}>"


def _record(page: dict, written_at: str) -> bytes:
    """One WARC record.  Its block is an HTTP response; a revisit has the head alone."""
    payload = page["payload"] or b""
    revisit = page["refers_row"] is not None
    head = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {page['payload_bytes']}\r\n\r\n").encode()
    block = head if revisit else head + payload
    fields = [("WARC-Type", "revisit" if revisit else "response"),
              ("WARC-Record-ID", _record_uri(page["page_id"], page["row"])),
              ("WARC-Date", written_at),
              ("WARC-Payload-Digest", f"sha256:{page['digest']}"),
              ("Content-Type", "application/http; msgtype=response"),
              ("Content-Length", str(len(block)))]
    if page["url"] is not None:
        uri = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", page["url"])
        fields.append(("WARC-Target-URI", uri))
    if revisit:
        fields += [("WARC-Refers-To", _record_uri(page["refers_to"], page["refers_row"])),
                   ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + _END


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", least_bytes: int = 100,
                   file_bytes: int = 256 << 20) -> DataFrame:
    """Write a record for every page into gzip files below ``folder``.

    Of pages with equal payloads of at least ``least_bytes``, the one with the smallest
    id is stored as a response and the others as revisits to it; a null id counts as the
    largest, and one of several rows with the smallest id is stored.  A null payload is
    empty.  A file is one gzip stream of up to about ``file_bytes`` before compression.
    Returns ``(file)``: the files of tasks that succeeded.  A task that is run again
    writes new files, and what a lost one left is never read.
    """
    spark = pages.sparkSession
    ship_package(spark)
    work = new_work_dir(spark, "warc_write")
    blocks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), payload.alias("payload")) \
        .withColumns({"digest": F.sha2("payload", 256), "payload_bytes": F.octet_length("payload"),
                      "row": F.monotonically_increasing_id()}) \
        .withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks))) \
        .write.option("compression", "zstd").parquet(f"{work}/pages")
    staged = spark.read.parquet(f"{work}/pages")

    small = staged.select("block", "row", "page_id", "digest", "payload_bytes")
    firsts = small.filter(F.col("payload_bytes") >= least_bytes).groupBy("digest").agg(
        F.min(F.struct(F.col("page_id").isNull().alias("last"), "page_id", "row")).alias("first"),
        F.count(F.lit(1)).alias("copies")).filter("copies > 1").drop("copies")
    revisits = join_spread(small, firsts, "digest").filter(F.col("first.row") != F.col("row")) \
        .select("row", F.col("first.page_id").alias("refers_to"), F.col("first.row").alias("refers_row"))
    written_at = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _open(folder)
        store.create_dir(path, recursive=True)
        out, packer, size, names = None, None, 0, []
        for batch in batches:
            for i in range(batch.num_rows):
                if out is None:
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    out, packer, size = store.open_output_stream(f"{path}/{name}", compression=None), zlib.compressobj(6, wbits=31), 0
                    names.append(f"{folder}/{name}")
                record = _record(batch.slice(i, 1).to_pylist()[0], written_at)
                out.write(packer.compress(record))
                size += len(record)
                if size >= file_bytes:
                    out.write(packer.flush())
                    out.close()
                    out = None
        if out is not None:
            out.write(packer.flush())
            out.close()
        yield pa.RecordBatch.from_pydict({"file": pa.array(names, pa.string())})

    staged.join(revisits, "row", "left").drop("block").mapInArrow(write, "file string") \
        .write.parquet(f"{work}/files")
    return spark.read.parquet(f"{work}/files")


class _Inflated:
    """Bytes of a gzip file from its start, whether it has one member or many."""

    def __init__(self, stream: pa.NativeFile) -> None:
        self.stream, self.unpacker, self.rest, self.held = stream, zlib.decompressobj(31), b"", b""

    def more(self) -> bytes:
        """The next piece, of at most _CHUNK bytes; empty at the end."""
        while True:
            if self.unpacker.eof:
                self.rest, self.unpacker = self.unpacker.unused_data, zlib.decompressobj(31)
            self.rest = self.rest or self.stream.read(_CHUNK)
            if not self.rest:
                return b""
            piece = self.unpacker.decompress(self.rest, _CHUNK)
            self.rest = self.unpacker.unconsumed_tail
            if piece:
                return piece

    def until(self, mark: bytes) -> bytes:
        """Up to and including ``mark``; empty at the end of the file."""
        while (at := self.held.find(mark)) < 0:
            piece = self.more()
            if not piece:
                if self.held.strip():
                    raise ValueError("archive ends within a record head")
                return b""
            self.held += piece
        head, self.held = self.held[:at + len(mark)], self.held[at + len(mark):]
        return head

    def take(self, n: int) -> Iterator[bytes]:
        while n:
            self.held = self.held or self.more()
            if not self.held:
                raise ValueError("archive ends within a record")
            piece, self.held = self.held[:n], self.held[n:]
            n -= len(piece)
            yield piece


def _fields(head: bytes) -> dict[str, str]:
    """Names in lower case -> values of a WARC or HTTP head."""
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs if name}


def normalise_archives(files: DataFrame, folder: str) -> DataFrame:
    """Rewrite archives so that each record is a gzip member of its own.

    ``files`` has a column ``file``.  Each is inflated once, piece by piece, so memory
    does not grow with files or records.  Below ``folder`` this writes the new archive
    and, beside it, ``<archive>.index`` with a line "offset length type" for each record.
    Returns the same index: ``(file, offset, length, record_type)``.  No files, no rows.
    """
    spark = files.sparkSession
    ship_package(spark)
    work = new_work_dir(spark, "warc_index")

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source in batch["file"].to_pylist():
                yield from rewrite_file(source)

    def rewrite_file(source: str) -> Iterator[pa.RecordBatch]:
        (store, path), (target, base) = _open(source), _open(folder)
        target.create_dir(base, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.gz"
        rows: list[tuple[int, int, str]] = []
        with store.open_input_stream(path, compression=None) as raw, \
                target.open_output_stream(f"{base}/{name}", compression=None) as out, \
                target.open_output_stream(f"{base}/{name}.index", compression=None) as index:
            inflated, offset = _Inflated(raw), 0
            while head := inflated.until(_END):
                fields, packer = _fields(head.lstrip()), zlib.compressobj(6, wbits=31)
                out.write(packer.compress(head.lstrip()))
                for piece in inflated.take(int(fields["content-length"]) + len(_END)):
                    out.write(packer.compress(piece))
                out.write(packer.flush())
                rows.append((offset, out.tell() - offset, fields["warc-type"]))
                offset = out.tell()
                index.write("{} {} {}\n".format(*rows[-1]).encode())
                if len(rows) == 10_000:
                    yield index_batch(name, rows)
                    rows = []
        yield index_batch(name, rows)

    def index_batch(name: str, rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
        offsets, lengths, kinds = zip(*rows) if rows else ((), (), ())
        return pa.RecordBatch.from_pydict({
            "file": pa.array([f"{folder}/{name}"] * len(rows), pa.string()),
            "offset": pa.array(offsets, pa.int64()), "length": pa.array(lengths, pa.int64()),
            "record_type": pa.array(kinds, pa.string())})

    files.select("file").repartition(int(spark.conf.get("spark.sql.shuffle.partitions"))) \
        .mapInArrow(rewrite, _INDEX).write.parquet(f"{work}/index")
    return spark.read.parquet(f"{work}/index")


def read_records(index: DataFrame) -> DataFrame:
    """Read the records that ``index`` lists, each from its own offset.

    Returns ``(page_id, url, record_type, refers_to, payload_bytes, payload_digest,
    payload)``.  A revisit's length and digest are those of the payload it refers to,
    and its payload is null.  Raises if a stored payload does not have its digest.
    """
    ship_package(index.sparkSession)
    schema = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
              "payload_digest string, payload binary")
    columns = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                         ("refers_to", pa.int64()), ("payload_bytes", pa.int64()),
                         ("payload_digest", pa.string()), ("payload", pa.binary())])

    def page_of(uri: str | None) -> int | None:
        number = uri.split(":")[2] if uri else ""
        return int(number) if number else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, stream, out, size = None, None, [], 0
        for batch in batches:
            for entry in batch.to_pylist():
                if entry["file"] != name:
                    store, path = _open(entry["file"])
                    name, stream = entry["file"], store.open_input_file(path)
                stream.seek(entry["offset"])
                head, _, block = zlib.decompress(stream.read(entry["length"]), 31).partition(_END)
                fields = _fields(head)
                http, _, payload = block[:int(fields["content-length"])].partition(_END)
                digest = fields["warc-payload-digest"].removeprefix("sha256:")
                revisit = fields["warc-type"] == "revisit"
                if not revisit and hashlib.sha256(payload).hexdigest() != digest:
                    raise ValueError(f"payload of {fields['warc-record-id']} does not have its digest")
                out.append({"page_id": page_of(fields["warc-record-id"]), "url": fields.get("warc-target-uri"),
                            "record_type": fields["warc-type"], "refers_to": page_of(fields.get("warc-refers-to")),
                            "payload_bytes": int(_fields(http)["content-length"]) if revisit else len(payload),
                            "payload_digest": digest, "payload": None if revisit else payload})
                size += len(payload)
                if size >= 16 * _CHUNK or len(out) == 10_000:
                    yield pa.RecordBatch.from_pylist(out, columns)
                    out, size = [], 0
        yield pa.RecordBatch.from_pylist(out, columns)

    return index.select("file", "offset", "length").mapInArrow(read, schema)


def archive_round_trip(pages: DataFrame, folder: str, **options: object) -> DataFrame:
    """Write pages as archives, normalise them, and read every record back."""
    files = write_archives(pages, f"{folder}/streams", **options)
    return read_records(normalise_archives(files, f"{folder}/records"))
