"""Web archives (WARC) in ZIP packages: writing, and reading without extraction.

Each writing task makes packages of its own in the shared folder. A package stores
``archive/data.warc.gz``, one gzip member per record, and ``indexes/index.cdx`` with
the place of each record. Members are stored, not compressed, so a record can be read
by its byte range. The written table of package names decides what belongs to the
archive; a package left by a lost task is in no table and is never read.

The reader takes the last bytes of a package, follows the central directory (with its
ZIP64 form for large packages) to the stored members, reads the index member and then
only the ranges of single records.

Of pages with equal payloads of at least ``least_bytes``, the one with the largest id
is a response and the others are revisits of it.

Defined results: a null payload is empty; a null address is left out of the record;
rows that repeat the page with the largest id are responses too; a page with a null id
is never revisited.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import struct
import uuid
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linescope.llm.frames import stored, utf8
from linescope.session import run_dir

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdx"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def place(folder: str):
    """File system and path of a folder given as a path or an address."""
    return FileSystem.from_uri(folder)


def record_bytes(page_id: str | None, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One WARC record. A revisit keeps the HTTP header and leaves out the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    fields = [("WARC-Type", "revisit" if refers_to else "response"), ("WARC-Record-ID", f"<urn:page:{page_id or ''}>"),
              ("WARC-Date", date)]
    if url:
        fields.append(("WARC-Target-URI", "".join(c if c.isprintable() and c != " " else "".join(f"%{b:02X}" for b in c.encode())
                                                  for c in url)))
    fields.append(("WARC-Payload-Digest", "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()))
    if refers_to:
        fields += [("WARC-Refers-To", f"<urn:page:{refers_to}>"), ("WARC-Profile", SAME_PAYLOAD)]
    fields += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], bytes, bytes]:
    """Fields, HTTP header and payload of a record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, http, payload


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 1000, package_bytes: int = 1 << 28,
                   id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write all pages and return the stored table (package, records)."""
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    own = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), utf8(pages, html_col).alias("payload"))
    own = own.withColumn("digest", F.unhex(F.sha1("payload")))
    large = F.octet_length("payload") >= least_bytes
    first = (own.filter(large).groupBy("digest").agg(F.max("page_id").alias("first_id"), F.count("*").alias("n"))
             .filter("n > 1").select(F.col("digest").alias("first_digest"), "first_id"))
    marked = own.join(first, large & (own["digest"] == first["first_digest"]), "left").select(
        F.col("page_id").cast("string"), "url", "payload",
        F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id")).cast("string").alias("refers_to"))

    def write(batches):
        files, path = place(folder)
        files.create_dir(path)
        rows = ((r for batch in batches for r in zip(*(batch[c] for c in ("page_id", "url", "payload", "refers_to")))))
        row = next(rows, None)
        while row:
            name, index, at = f"{uuid.uuid4().hex}.zip", [], 0
            with files.open_output_stream(f"{path}/{name}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
                with package.open(DATA, "w", force_zip64=True) as data:
                    while row and at < package_bytes:
                        page_id, url, payload, refers_to = row
                        member = gzip.compress(record_bytes(page_id, url, payload, refers_to, date), 6, mtime=0)
                        data.write(member)
                        index.append(f"{at} {len(member)}\n")
                        at += len(member)
                        row = next(rows, None)
                package.writestr(INDEX, "".join(index))
            yield pd.DataFrame({"package": [f"{folder}/{name}"], "records": [len(index)]})

    return stored(marked.mapInPandas(write, "package string, records long"), "packages")


def stored_members(file) -> dict[str, tuple[int, int]]:
    """(first byte, size) of each stored member of a ZIP file, by name."""
    size = file.size()
    tail_at = max(0, size - 65557 - 20)
    tail = file.read_at(size - tail_at, tail_at)
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("not a ZIP file")
    count, length, start = struct.unpack("<HII", tail[end + 10:end + 20])
    if end >= 20 and tail[end - 20:end - 16] == b"PK\6\7":
        # The locator gives the place of the ZIP64 end record.
        record = file.read_at(56, struct.unpack("<Q", tail[end - 12:end - 4])[0])
        count, length, start = struct.unpack("<QQQ", record[32:56])
    directory, at, found = file.read_at(length, start), 0, {}
    for _ in range(count):
        method, = struct.unpack("<H", directory[at + 10:at + 12])
        packed, full, name_size, extra_size, note_size = struct.unpack("<IIHHH", directory[at + 20:at + 34])
        local, = struct.unpack("<I", directory[at + 42:at + 46])
        name = directory[at + 46:at + 46 + name_size].decode()
        extra = directory[at + 46 + name_size:at + 46 + name_size + extra_size]
        while len(extra) >= 4:
            kind, size_here = struct.unpack("<HH", extra[:4])
            if kind == 1:
                # Holds, in this order, only the values that did not fit.
                wide = list(struct.unpack(f"<{size_here // 8}Q", extra[4:4 + size_here // 8 * 8]))
                full = wide.pop(0) if full == 0xFFFFFFFF else full
                packed = wide.pop(0) if packed == 0xFFFFFFFF else packed
                local = wide.pop(0) if local == 0xFFFFFFFF else local
            extra = extra[4 + size_here:]
        at += 46 + name_size + extra_size + note_size
        if method == zipfile.ZIP_STORED:
            # The local header's name and extra field may differ in length.
            sizes = struct.unpack("<HH", file.read_at(4, local + 26))
            found[name] = local + 30 + sum(sizes), packed
    return found


def record_places(packages: DataFrame) -> DataFrame:
    """(package, first, size): the byte range of each record."""
    def places(batches):
        for batch in batches:
            for name in batch["package"]:
                files, path = place(name)
                with files.open_input_file(path) as file:
                    members = stored_members(file)
                    start, size = members[INDEX]
                    lines = [tuple(map(int, x.split())) for x in file.read_at(size, start).splitlines()]
                    base = members[DATA][0]
                yield pd.DataFrame({"package": name, "first": [base + a for a, _ in lines], "size": [n for _, n in lines]})

    return packages.select("package").mapInPandas(places, "package string, first long, size long")


def ranges(file, spans: list[tuple[int, int]]) -> Iterator[bytes]:
    for first, size in spans:
        yield gzip.decompress(file.read_at(size, first))


def read_archives(packages: DataFrame, id_type: str = "bigint") -> DataFrame:
    """All records of the packages: (page_id, url, payload_bytes, payload_digest,
    record_type, refers_to, payload); a revisit's payload is null."""
    def page(name: str | None) -> str | None:
        return name[len("<urn:page:"):-1] or None if name else None

    def read(batches):
        for batch in batches:
            for name, part in batch.groupby("package", sort=False):
                files, path = place(name)
                rows = []
                with files.open_input_file(path) as file:
                    for record in ranges(file, list(zip(part["first"], part["size"]))):
                        fields, http, payload = parse_record(record)
                        whole = fields["WARC-Type"] == "response"
                        size = int(http.decode().rpartition("Content-Length: ")[2])
                        digest = base64.b32decode(fields["WARC-Payload-Digest"][5:]).hex()
                        if whole and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
                            raise ValueError(f"damaged record {fields['WARC-Record-ID']} in {name}")
                        rows.append((page(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), size, digest,
                                     fields["WARC-Type"], page(fields.get("WARC-Refers-To")), payload if whole else None))
                        if len(rows) == 500:
                            yield pd.DataFrame(rows, columns=names)
                            rows = []
                yield pd.DataFrame(rows, columns=names)

    names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
    schema = ("page_id string, url string, payload_bytes long, payload_digest string, record_type string, "
              "refers_to string, payload binary")
    found = record_places(packages).mapInPandas(read, schema)
    return found.withColumns({c: F.col(c).cast(id_type) for c in ("page_id", "refers_to")})


def archive_round_trip(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write the pages to archives and list the records read back from them."""
    packages = write_archives(pages, folder or run_dir(pages.sparkSession, "web-archives"))
    return read_archives(packages).drop("url", "payload")
