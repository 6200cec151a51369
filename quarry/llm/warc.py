"""WARC archives: written as whole-file gzip streams, then normalised to one gzip member per record with an offset index.

:func:`write_streams` stores web pages as archives that are compressed as a whole; such files can only be read from the start.
:func:`normalise` inflates each of them once, from front to back, and writes every record as a gzip member of its own, with
an index of where each member lies. :func:`read_records` reads any part of an archive by that index, in many tasks at once.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.workspace import job_folder, remove_own_folder

BREAK = "\r\n\r\n"  # ends a record's header, and the record
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HOT = 1000  # a payload held by more than one in HOT pages is broadcast; there are fewer than HOT of them
SPAN = 64_000_000  # compressed bytes that one task reads back
BUFFER = 4_000_000
INDEX = "archive string, offset bigint, length bigint, record_id string, record_type string"
RECORD = "record_id string, record_type string, target string, digest string, refers_to string, payload_bytes bigint, payload binary"


def payload_digest(payload: Column) -> Column:
    """SHA-1 of a string or binary in upper-case base32, as WARC headers state it."""
    parts = [F.lpad(F.conv(F.substring(F.sha1(payload), 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def with_first_copies(pages: DataFrame, folder: str) -> DataFrame:
    """Add ``first`` to (id, digest, ...): the largest id among rows with the same digest, null where no other row has it.

    Digests that many rows share meet those rows by broadcast, so that no task gets all copies of one payload.
    """
    spark = pages.sparkSession
    pages.groupBy("digest").agg(F.max("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").write.parquet(f"{folder}/copies")
    copies = spark.read.schema("digest string, first bigint, n bigint").parquet(f"{folder}/copies")
    hot = F.col("n") * HOT > pages.count()
    marked = pages.join(F.broadcast(copies.where(hot).select("digest", F.col("first").alias("hot"), F.lit(True).alias("is_hot"))), "digest", "left")
    key = F.when(F.col("is_hot"), F.concat(F.lit("hot "), F.rand())).otherwise(F.col("digest"))
    rest = copies.where(~hot).select(F.col("digest").alias("key"), "first")
    return marked.withColumn("key", key).join(rest, "key", "left").withColumn("first", F.coalesce("hot", "first")).drop("key", "hot", "is_hot")


def header_value(value: Column) -> Column:
    """Text that fits a header line: spaces and line breaks are percent-encoded, null is empty."""
    out = F.coalesce(value.cast("string"), F.lit(""))
    for character, code in ((" ", "%20"), ("\r", "%0D"), ("\n", "%0A")):
        out = F.replace(out, F.lit(character), F.lit(code))
    return out


def write_streams(pages: DataFrame, folder: str, date: str | None = None, page_id: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Write a WARC record for every page below ``folder``, each file one gzip stream.

    Of pages with the same HTML the one with the largest id is a ``response`` record; the others are ``revisit`` records that
    refer to it and hold no HTML. Rows that repeat that id with that HTML are responses too. A null HTML is
    empty; null ids come before all others.
    """
    date = date or dt.datetime.now(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(html, F.lit(""))
    rows = pages.select(F.col(page_id).cast("bigint").alias("id"), F.col(url).alias("url"), payload.alias("payload"), payload_digest(payload).alias("digest"))
    rows = with_first_copies(rows, job_folder(pages.sparkSession, "copies"))
    revisit = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("id"))
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("payload"), F.lit(BREAK))
    fields = [
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", name("id")),
        ("WARC-Target-URI", header_value(F.col("url"))),
        ("WARC-Date", F.lit(date)),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        ("WARC-Refers-To", F.when(revisit, name("first"))),
        ("WARC-Profile", F.when(revisit, PROFILE)),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", F.octet_length("block").cast("string")),
    ]
    header = F.concat_ws("\r\n", F.lit("WARC/1.1"), *[F.concat(F.lit(f"{field}: "), value) for field, value in fields])
    blocks = rows.withColumn("block", F.when(revisit, http).otherwise(F.concat(http, "payload")))
    blocks.select(F.concat(header, F.lit(BREAK), "block")).write.option("lineSep", BREAK).option("compression", "gzip").text(folder)


def parse_header(lines: bytes) -> dict[str, str]:
    """Fields of a WARC or HTTP header by lower-case name; the first line, which has none, is left out."""
    fields = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in fields}


def split_records(pieces: Iterable[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header and all bytes of every WARC record in a stream that comes in pieces."""
    held, size, wanted, header = [], 0, None, {}
    for piece in pieces:
        held.append(piece)
        size += len(piece)
        while size:
            if wanted is None:
                held = [b"".join(held).lstrip(b"\r\n")]
                size, end = len(held[0]), held[0].find(BREAK.encode())
                if end < 0:
                    break
                header = parse_header(held[0][:end])
                wanted = end + int(header["content-length"]) + 2 * len(BREAK)
            if size < wanted:
                break
            data = b"".join(held)
            yield header, data[:wanted]
            held, size, wanted = [data[wanted:]], size - wanted, None
    if size:
        raise ValueError(f"the archive ends within a record, after {size} of {wanted} bytes")


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Where a path lies and its name there, for tasks that write or read files themselves."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path))


def normalise(spark: SparkSession, source: str, folder: str, level: int = 6) -> DataFrame:
    """Rewrite the gzip-compressed archives below ``source`` with one gzip member per record; returns their index.

    Each archive is inflated once as a stream, never held as a whole. The index has a row (archive, offset, length,
    record_id, record_type) for each record and is stored beside the archives, in ``folder``/index. A task that is
    tried again writes a new file, and the index names only files of tasks that ended.
    """

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = file_system(folder)
        system.create_dir(f"{root}/archives")
        rows = ((path, piece) for batch in batches for path, piece in zip(*[c.to_pylist() for c in batch.columns], strict=True))
        following = next(rows, None)
        while following:
            path, found, offset = following[0], [], 0
            name = f"archives/{re.sub(r'(.txt|.warc)?(.gz)?$', '', path.rsplit('/', 1)[-1])}-{uuid.uuid4().hex[:8]}.warc.gz"

            def pieces() -> Iterator[bytes]:
                nonlocal following
                while following and following[0] == path:
                    yield following[1] + BREAK.encode()
                    following = next(rows, None)

            with system.open_output_stream(f"{root}/{name}", compression=None) as out:
                for header, record in split_records(pieces()):
                    member = zlib.compress(record, level, wbits=31)
                    out.write(member)
                    found.append((name, offset, len(member), header.get("warc-record-id", "").strip("<>"), header.get("warc-type")))
                    offset += len(member)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found, strict=True), [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()], strict=True)], names=["archive", "offset", "length", "record_id", "record_type"])

    stream = spark.read.option("lineSep", BREAK).text(source).select(F.col("_metadata.file_path").alias("path"), F.col("value").cast("binary"))
    stream.mapInArrow(rewrite, INDEX).write.parquet(f"{folder}/index")
    return spark.read.schema(INDEX).parquet(f"{folder}/index")


def parse_record(data: bytes) -> tuple:
    """A row of :data:`RECORD` from the bytes of one record."""
    head, _, rest = data.partition(BREAK.encode())
    header = parse_header(head)
    payload, http, whole = rest[: int(header["content-length"])], b"", header["warc-type"] != "revisit"
    if header["warc-type"] in ("response", "request", "revisit"):  # others have no HTTP header in front
        http, _, payload = payload.partition(BREAK.encode())
    size = len(payload) if whole else int(parse_header(http).get("content-length", 0))
    refers = header.get("warc-refers-to")
    return header.get("warc-record-id", "").strip("<>"), header["warc-type"], header.get("warc-target-uri"), header.get("warc-payload-digest", "").removeprefix("sha1:"), refers and refers.strip("<>"), size, payload if whole else None


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that rows of an index name, read from the archives in ``folder``; filter the index to read some only.

    ``payload`` is null for revisits; ``payload_bytes`` and ``digest`` are always those of the full payload.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = file_system(folder)
        name, archive = None, None
        for batch in batches:
            found, size = [], 0
            for wanted, offset, length in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if wanted != name:
                    name, archive = wanted, io.BufferedReader(system.open_input_file(f"{root}/{wanted}"), BUFFER)
                archive.seek(offset)
                found.append(parse_record(zlib.decompress(archive.read(length), wbits=31)))
                size += found[-1][5]
                if size > BUFFER:
                    yield as_batch(found)
                    found, size = [], 0
            if found:
                yield as_batch(found)

    tasks = (index.agg(F.sum("length")).first()[0] or 0) // SPAN + 1
    places = index.select("archive", "offset", "length").repartition(max(tasks, index.sparkSession.sparkContext.defaultParallelism), "archive", F.expr(f"offset div {SPAN // 8}"))
    return places.sortWithinPartitions("archive", "offset").mapInArrow(read, RECORD)


def as_batch(records: list[tuple]) -> pa.RecordBatch:
    """Rows of :data:`RECORD` as an Arrow batch."""
    kinds = [pa.string()] * 5 + [pa.int64(), pa.binary()]
    columns = [pa.array(c, t) for c, t in zip(zip(*records, strict=True), kinds, strict=True)]
    return pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in RECORD.split(", ")])


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Write pages (page_id, url, html) as archives with an index below ``folder``, and read all records back."""
    spark = pages.sparkSession
    streams = f"{job_folder(spark, 'streams')}/warc"
    write_streams(pages, streams)
    index = normalise(spark, streams, folder)
    remove_own_folder(spark, streams)
    return read_records(index, folder)


def run_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, and report what the archives hold for each of them."""
    pages = spark.read.schema("page_id bigint, url string, html string").parquet(f"{folder.rstrip('/')}/pages.parquet")
    page = lambda c: F.expr(f"try_cast(nullif(substring({c}, 10), '') as bigint)")
    found = archive_pages(pages, job_folder(spark, "archives"))
    digest = F.coalesce(payload_digest(F.col("payload")), F.col("digest"))
    return found.select(page("record_id").alias("page_id"), "payload_bytes", digest.alias("payload_digest"), "record_type", page("refers_to").alias("refers_to"))
