"""Web archives (WARC 1.1): writing them, giving every record its own gzip member, and reading by offset."""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewright.llm.common import Scratch

PIECE = 1 << 20
RECORD_URI = "urn:page:"


def _files(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """File system and path of a local path or a file, HDFS or object-store address."""
    return pyarrow.fs.FileSystem.from_uri(uri)


def _record_head(kind: str, name: str, url: str | None, digest: str, length: int, refers_to: str | None, date: str) -> tuple[bytes, bytes]:
    """WARC header and HTTP header of one record; a revisit has no payload of its own."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n".encode()
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<{RECORD_URI}{name}>",
        "WARC-Date": date,
        "WARC-Target-URI": " ".join(url.split()) if url else None,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": f"<{RECORD_URI}{refers_to}>" if refers_to is not None else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if kind == "revisit" else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http) + (length if kind == "response" else 0),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode("utf-8", "replace"), http


def _read_head(stream: BinaryIO) -> tuple[bytes, dict[str, str]] | None:
    """Raw header and its fields (names in lower case) of the next record; None at the end."""
    first = stream.readline()
    while first in (b"\r\n", b"\n"):
        first = stream.readline()
    if not first:
        return None
    raw, fields = [first], {}
    while (line := stream.readline()) not in (b"\r\n", b"\n", b""):
        raw.append(line)
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return b"".join(raw) + b"\r\n", fields


def normalise_archive(source: BinaryIO, target: BinaryIO) -> Iterator[dict]:
    """Rewrite a gzipped archive so that every record is a gzip member of its own.

    The source may be a single gzip stream over all records; it is inflated once,
    piece by piece, so neither the archive nor a long record is held in memory.
    Yields each record's index entry: id, type, offset and length of its member.
    """
    with gzip.GzipFile(fileobj=source, mode="rb") as records:
        offset = 0
        while (head := _read_head(records)) is not None:
            raw, fields = head
            with gzip.GzipFile(fileobj=target, mode="wb", filename="", mtime=0, compresslevel=6) as member:
                member.write(raw)
                left = int(fields["content-length"])
                while left:
                    piece = records.read(min(left, PIECE))
                    if not piece:
                        raise EOFError("the archive ends inside a record")
                    member.write(piece)
                    left -= len(piece)
                member.write(b"\r\n\r\n")
            end = target.tell()
            yield {"id": fields.get("warc-record-id"), "type": fields.get("warc-type"), "offset": offset, "length": end - offset}
            offset = end


def read_record(archive, offset: int, length: int) -> dict:
    """One record of a normalised archive, found by its index entry alone.

    The digest and size of a response are taken from its payload; a revisit names
    those of the payload it refers to.
    """
    archive.seek(offset)
    with gzip.GzipFile(fileobj=pyarrow.BufferReader(archive.read(length))) as member:
        _, fields = _read_head(member)
        body = member.read(int(fields["content-length"]))
    http, _, payload = body.partition(b"\r\n\r\n")
    name = lambda key: fields[key].strip("<>").removeprefix(RECORD_URI) if key in fields else None
    record = {"id": name("warc-record-id"), "record_type": fields["warc-type"], "refers_to": name("warc-refers-to")}
    if record["record_type"] == "revisit":
        sizes = [line.split(b":")[1] for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")]
        return record | {"payload_bytes": int(sizes[0]), "payload_digest": fields["warc-payload-digest"].removeprefix("sha1:")}
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return record | {"payload_bytes": len(payload), "payload_digest": digest, "payload": payload}


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z", id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> DataFrame:
    """Write one WARC record per row, each task's records as one gzip stream; returns the written files (column archive).

    Of rows with equal payloads of at least ``min_revisit_bytes`` bytes, the one
    with the smallest id is a response and the others are revisits of it.  A null
    payload is empty.  Rows with a null id, and rows repeated with the smallest id,
    are responses of their own.  A task that runs again writes files under new names,
    and only those of the finished attempt are returned.
    """
    scratch = Scratch(pages.sparkSession)
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    repeated = rows.filter(F.octet_length("payload") >= min_revisit_bytes).groupBy("digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
    repeated = scratch.store(repeated.filter("n > 1").drop("n"))
    records = rows.join(repeated, "digest", "left").select(
        F.col("id").cast("string").alias("id"), "url", "payload", "digest", F.when(F.col("id") > F.col("first"), F.col("first")).cast("string").alias("refers_to")
    )

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
        files, place = _files(path)
        files.create_dir(place.rpartition("/")[0], recursive=True)
        with files.open_output_stream(place, compression=None) as out, gzip.GzipFile(fileobj=out, mode="wb", filename="", mtime=0, compresslevel=1) as stream:
            for batch in batches:
                for row in batch.itertuples(index=False):
                    kind = "response" if row.refers_to is None else "revisit"
                    digest = base64.b32encode(bytes.fromhex(row.digest)).decode()
                    name = row.id if row.id is not None else ""
                    head, http = _record_head(kind, name, row.url, digest, len(row.payload), row.refers_to, date)
                    stream.write(head + http)
                    stream.write(row.payload if kind == "response" else b"")
                    stream.write(b"\r\n\r\n")
        yield pd.DataFrame({"archive": [path]})

    return scratch.store(records.mapInPandas(write, "archive string"))


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Give every record of the listed archives its own gzip member.

    Next to each new archive a sidecar index is written, one JSON line per record.
    Returns archive and index (their addresses) and records (how many).
    """

    def normalise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for source in batch["archive"]:
                path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
                files, place = _files(path)
                files.create_dir(place.rpartition("/")[0], recursive=True)
                old_files, old_place = _files(source)
                count = 0
                with (
                    old_files.open_input_stream(old_place, compression=None) as old,
                    files.open_output_stream(place, compression=None) as new,
                    files.open_output_stream(f"{place}.index", compression=None) as index,
                ):
                    for count, entry in enumerate(normalise_archive(old, new), 1):
                        index.write(json.dumps(entry).encode() + b"\n")
                yield pd.DataFrame({"archive": [path], "index": [f"{path}.index"], "records": [count]})

    spread = archives.repartition(max(archives.count(), 1))
    return Scratch(archives.sparkSession).store(spread.mapInPandas(normalise, "archive string, index string, records bigint"))


def read_archives(normalised: DataFrame) -> DataFrame:
    """Every record of normalised archives, read member by member through the sidecar index.

    Returns id, record_type, refers_to (ids as text), payload_bytes and payload_digest (base32 SHA-1).
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["id", "record_type", "refers_to", "payload_bytes", "payload_digest"]
        for batch in batches:
            for archive, index in zip(batch["archive"], batch["index"]):
                files, place = _files(archive)
                with files.open_input_file(place) as data, files.open_input_stream(_files(index)[1], compression=None) as lines:
                    entries = [json.loads(line) for line in lines.read().splitlines()]
                    for start in range(0, len(entries), 1000):
                        found = [read_record(data, e["offset"], e["length"]) for e in entries[start : start + 1000]]
                        yield pd.DataFrame([[r[c] for c in columns] for r in found], columns=columns)

    schema = "id string, record_type string, refers_to string, payload_bytes bigint, payload_digest string"
    return normalised.repartition(max(normalised.count(), 1)).mapInPandas(read, schema)
