"""Web archives: a sharded WARC writer whose files follow from the rows alone, and a reader.

Records are sorted by page id and dealt to shards at fixed ids, so a rerun
writes the same files. A shard rolls over to a new file once the compressed
size reaches a limit. Headers and digests are made anew. Tasks write under
temporary names that no other attempt uses and report what they wrote; only
files in that manifest are renamed to their final names, so a lost or repeated
task leaves no half file under a final name.

Equal payloads are stored once: the page with the largest id is the response,
the others revisit it and hold headers only.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowgate.llm.shared import stored

FILE_BYTES = 1_000_000_000
SHARD_PAGES = 5_000
SAMPLED_IDS = 100_000
RECORD_DATE = "1970-01-01T00:00:00Z"
RECORD_URN = "urn:page:"
MANIFEST = "temporary string, name string, records long, bytes long"


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder given as an address or a plain path."""
    return fs.FileSystem.from_uri(folder) if ":/" in folder else (fs.LocalFileSystem(), folder)


def warc_record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One record: a response with its payload, or a revisit with the HTTP headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    target = "".join(c if c > " " and c != "\x7f" else f"%{ord(c):02X}" for c in url or "about:blank")
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{RECORD_URN}{page_id}>",
        f"WARC-Date: {RECORD_DATE}",
        f"WARC-Target-URI: {target}",
        "Content-Type: application/http; msgtype=response",
        f"WARC-Payload-Digest: sha1:{digest}",
        f"WARC-Block-Digest: sha1:{_digest(block)}",
    ]
    if refers_to is not None:
        headers.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        headers.append(f"WARC-Refers-To: <{RECORD_URN}{refers_to}>")
    headers.append(f"Content-Length: {len(block)}")
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers, block) of each record of an open, uncompressed WARC stream."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("not a WARC record")
        headers = {}
        while (line := stream.readline().decode()).strip():
            name, _, value = line.partition(":")
            headers[name.lower()] = value.strip()
        size = int(headers["content-length"])
        block = stream.read(size)
        if len(block) < size or f"sha1:{_digest(block)}" != headers["warc-block-digest"]:
            raise ValueError(f"damaged record {headers.get('warc-record-id')}")
        yield headers, block


def payload_sources(pages: DataFrame, key: str = "page_id", payload: str = "html") -> DataFrame:
    """(key, digest, refers_to) of each payload that a page with a larger id has too."""
    digests = stored(
        pages.select(F.col(key).alias("key"), F.unhex(F.sha2(F.coalesce(payload, F.lit("")), 256)).alias("digest")),
        "payload-digests",
    )
    largest = digests.groupBy("digest").agg(F.min("key").alias("least"), F.max("key").alias("refers_to"))
    # Stored, so that Spark can split the join at a payload that very many pages have.
    shared = stored(largest.filter("least < refers_to").select("digest", "refers_to"), "shared-payloads")
    return digests.join(shared, "digest").filter("key < refers_to").select("key", "digest", "refers_to").distinct()


def write_warc(
    pages: DataFrame,
    folder: str,
    key: str = "page_id",
    url: str = "url",
    payload: str = "html",
    file_bytes: int = FILE_BYTES,
    shard_pages: int = SHARD_PAGES,
) -> DataFrame:
    """Write a record for each page into gzip files in `folder`; return the manifest.

    `folder` is new and shared by the cluster. Page ids are integers; rows that
    share one get a record each. A null payload is empty, a null address becomes about:blank, and other columns
    are left out. An empty table writes no file.
    """
    count = pages.count()
    # Ids between shards come from ids picked by their hash: the same for each run, and at most
    # about SAMPLED_IDS of them whatever the number of pages.
    picked = pages.select(F.col(key).cast("long").alias("id")).filter(
        F.pmod(F.xxhash64("id"), F.lit(max(1, count // SAMPLED_IDS))) == 0
    )
    ids = sorted(row.id for row in picked.collect())
    shards = max(1, min(-(-count // shard_pages), len(ids)))
    limits = [ids[len(ids) * i // shards] for i in range(1, shards)]

    rows = pages.select(
        F.col(key).cast("long").alias("page_id"), F.lit(None).cast("long").alias("refers_to"), F.col(url).alias("url"),
        F.encode(F.coalesce(payload, F.lit("")), "utf-8").alias("payload"),
    )
    known = payload_sources(pages, key, payload).select(
        F.col("key").cast("long").alias("page_id"), "refers_to",
        F.lower(F.hex("digest")).alias("url"), F.lit(None).cast("binary").alias("payload"),
    )

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard = np.searchsorted(limits, batch.column("page_id").to_numpy(), side="right")
            yield batch.append_column("shard", pa.array(shard.astype("int32")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        store.create_dir(f"{root}/temporary")
        attempt, done = uuid.uuid4().hex, []
        shard, part, records, out, named, sources = -1, 0, 0, None, None, {}

        def close() -> None:
            size = out.tell()
            out.close()
            done.append((f"temporary/{attempt}-{shard}-{part}", f"pages-{shard:06d}-{part:04d}.warc.gz", records, size))

        for batch in batches:
            for page_id, refers_to, url, payload, own in zip(*(batch.column(i).to_pylist() for i in range(5))):
                if payload is None:  # says what a page with this id and payload digest, which comes later, refers to
                    if page_id != named:
                        named, sources = page_id, {}
                    sources[url] = refers_to
                    continue
                if own != shard or out.tell() >= file_bytes:
                    if out is not None:
                        close()
                    shard, part, records = own, part + 1 if own == shard else 0, 0
                    out = store.open_output_stream(f"{root}/temporary/{attempt}-{shard}-{part}", compression=None)
                earlier = sources.get(hashlib.sha256(payload).hexdigest()) if page_id == named else None
                record = warc_record(page_id, url, payload, _digest(payload), earlier)
                out.write(gzip.compress(record, 4, mtime=0))
                records += 1
        if out is not None:
            close()
        if done:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c) for c in zip(*done)], ["temporary", "name", "records", "bytes"]
            )

    def commit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        for batch in batches:
            for temporary, name in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                # A repeated task finds the file under its final name already.
                if store.get_file_info(f"{root}/{temporary}").type == fs.FileType.File:
                    store.move(f"{root}/{temporary}", f"{root}/{name}")
            yield batch

    both = rows.unionByName(known)
    dealt = both.mapInArrow(deal, "page_id long, refers_to long, url string, payload binary, shard int")
    written = dealt.repartitionById(shards, F.col("shard")).sortWithinPartitions(
        "shard", "page_id", F.col("payload").isNotNull()
    )
    manifest = stored(written.mapInArrow(write, MANIFEST), "archive-written")
    return stored(manifest.mapInArrow(commit, MANIFEST), "archive-manifest")


def read_warc(manifest: DataFrame, folder: str) -> DataFrame:
    """A row for each record in the manifest's files, each checked against its digest.

    (page_id, url, record_type, refers_to, payload_bytes, payload_digest,
    payload); a revisit has no payload, but the size and digest of the full one.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
        names = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
        for batch in batches:
            for name in batch.column("name").to_pylist():
                rows, held = [], 0
                with store.open_input_stream(f"{root}/{name}", compression=None) as raw, gzip.open(raw) as stream:
                    for headers, block in read_records(stream):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        revisit = headers["warc-type"] == "revisit"
                        digest = headers["warc-payload-digest"].removeprefix("sha1:")
                        if not revisit and digest != _digest(payload):
                            raise ValueError(f"damaged payload in {name}")
                        source = headers.get("warc-refers-to")
                        rows.append((
                            int(headers["warc-record-id"].strip("<>").removeprefix(RECORD_URN)),
                            headers["warc-target-uri"], headers["warc-type"],
                            int(source.strip("<>").removeprefix(RECORD_URN)) if source else None,
                            int(http.rpartition(b"Content-Length: ")[2]), digest, None if revisit else payload,
                        ))
                        held += len(block)
                        if held > 8_000_000:
                            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    files = max(1, manifest.count())
    return manifest.select("name").repartition(files).mapInArrow(
        read,
        "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string,"
        " payload binary",
    )
