"""Web archives without repeated payloads.

Every page becomes one WARC record.  Of records with equal payloads one is written in full
as a response; the others are revisits that refer to it and carry headers alone.  Only
digests and ids are shuffled to find the originals.  Archives are gzip files in the folder
named by the caller, which any store that Spark writes to can hold.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmap.session import new_work_dir, shared_dir

#: Records of one archive, at most.
ARCHIVE_RECORDS = 10_000
#: Payloads of fewer bytes are written again each time rather than referred to.
LEAST_BYTES = 0
#: Bytes of archive that a reader unpacks at once.
READ_BYTES = 1 << 20


def payload_digest(payload: Column) -> Column:
    """SHA-1 of a text's UTF-8 bytes in upper-case base32, as archives state it."""
    digest = F.sha1(F.encode(payload, "UTF-8"))
    groups = [F.translate(F.lpad(F.conv(F.substring(digest, i, 10), 16, 32), 8, "0"),
                          "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567") for i in (1, 11, 21, 31)]
    return F.concat(*groups)


def write_archives(pages: DataFrame, folder: str, least_bytes: int = LEAST_BYTES) -> None:
    """Write a record for every row of ``pages`` (``page_id``, ``url``, ``html``) to ``folder``.

    Of equal payloads of at least ``least_bytes`` the row with the largest ``page_id`` is the
    response; a repeat of that very row is one as well, and so is a row without ``page_id``.  A null ``html`` is an empty payload,
    a null ``url`` an empty target; line breaks in a target are written as ``%0A`` and
    ``%0D``.  Other columns are ignored.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", F.regexp_replace(F.regexp_replace(F.coalesce("url", F.lit("")), "\r", "%0D"), "\n", "%0A").alias("url"),
                         payload.alias("payload"), payload_digest(payload).alias("digest"), F.octet_length(payload).cast("long").alias("bytes"))
    originals = (pages.select("digest", "bytes", "page_id").where(F.col("bytes") >= least_bytes)
                 .groupBy("digest").agg(F.max("page_id").alias("original")))
    revisit = F.coalesce(F.col("page_id") != F.col("original"), F.lit(False))
    block = F.when(revisit, "").otherwise(F.col("payload"))
    header = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("none")), F.lit(">")),
        F.concat(F.lit("WARC-Target-URI: "), F.col("url")),
        F.concat(F.lit("WARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("original"), F.lit(">"))),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.concat(F.lit("Content-Length: "), F.octet_length(block)), F.lit("\r\n"))
    (pages.join(originals, "digest", "left").select(F.concat(header, block).alias("record"))
     .write.option("maxRecordsPerFile", ARCHIVE_RECORDS).option("lineSep", "\r\n\r\n").option("compression", "gzip").text(folder))


def _records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of one gzip archive, a part of it in memory at a time."""
    unpack, held, at = zlib.decompressobj(31), b"", 0

    def need(done) -> bool:
        nonlocal unpack, held, at
        parts, size = [held], len(held)
        while not done(parts, size):
            if unpack.eof:
                rest = unpack.unused_data + data[at:] if unpack.unused_data else data[at:]
                if not rest:
                    break
                at, unpack = len(data) - len(rest), zlib.decompressobj(31)
            source = unpack.unconsumed_tail
            if not source:
                source, at = data[at: at + READ_BYTES], at + READ_BYTES
                if not source:
                    break
            parts.append(unpack.decompress(source, 4 * READ_BYTES))
            size += len(parts[-1])
        held = b"".join(parts)
        return bool(held)

    while need(lambda parts, _: b"\r\n\r\n" in parts[-1] or len(parts) > 1 and b"\r\n\r\n" in parts[-2][-3:] + parts[-1]):
        head, _, held = held.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        length = int(fields["Content-Length"])
        need(lambda _, size, least=length + 4: size >= least)
        yield fields, held[:length]
        held = held[length + 4:]


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives in ``folder``, revisits resolved to their responses.

    Returns ``page_id, url, record_type, payload_digest, refers_to, payload_bytes``; a
    revisit's payload size is that of the response it refers to.  The archives are unpacked
    once; their headers are checkpointed in the shared folder.
    """
    shared_dir(spark)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                            ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("own_bytes", pa.int64())])
        for batch in batches:
            for data in batch.column("content"):
                rows = []
                for fields, block in _records(data.as_py()):
                    page, other = (re.search(r"-?\d+(?=>)", fields.get(name, "")) for name in ("WARC-Record-ID", "WARC-Refers-To"))
                    rows.append({"page_id": int(page[0]) if page else None, "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
                                 "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
                                 "refers_to": int(other[0]) if other else None, "own_bytes": len(block)})
                yield pa.RecordBatch.from_pylist(rows, schema)

    records = (spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("content")
               .mapInArrow(run, "page_id long, url string, record_type string, payload_digest string, refers_to long, own_bytes long").checkpoint())
    responses = (records.where("record_type = 'response'").groupBy(F.col("page_id").alias("refers_to"), "payload_digest")
                 .agg(F.max("own_bytes").alias("full_bytes")))
    return records.join(responses, ["refers_to", "payload_digest"], "left").select(
        "page_id", "url", "record_type", "payload_digest", "refers_to", F.coalesce("full_bytes", "own_bytes").alias("payload_bytes"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages under the shared folder and read the archives back."""
    folder = new_work_dir(spark, "archives")
    write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), folder)
    return read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
