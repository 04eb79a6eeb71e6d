"""Legacy ARC web archives converted to WARC.

An ARC file opens with a version block that names the fields of its record
headers; version 1 has five fields, version 2 ten.  Each record's declared length
says where the next one begins.  The converter turns a record into its WARC
equivalent: identifier, timestamp, type and digests are worked out from what ARC holds.
"""

from __future__ import annotations

import re
import uuid
from base64 import b32encode
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from hashlib import sha1

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burstline.sources.scratch import fresh_dir, stored

FIELDS = {
    1: "URL IP-address Archive-date Content-type Archive-length",
    2: "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length",
}


def digest(data: bytes) -> str:
    return b32encode(sha1(data).digest()).decode()


@dataclass(frozen=True)
class ArcRecord:
    fields: dict[str, str]
    block: bytes


def write_arc(records: Iterable[tuple[str, str, bytes]], version: int = 1, name: str = "pages.arc") -> bytes:
    """An ARC file of (url, 14-digit date, HTTP response) records."""
    about = f"{version} 0 burstline\n{FIELDS[version]}\n".encode()
    out, at = [], 0
    for url, date, kind, block in [(f"filedesc://{name}", "19700101000000", "text/plain", about),
                                   *((u, d, "text/html", b) for u, d, b in records)]:
        url = re.sub(r"\s", lambda m: f"%{ord(m[0]) % 256:02X}", url) or "-"
        more = f" 200 {digest(block)} - {at} {name}" if version == 2 else ""
        out.append(f"{url} 0.0.0.0 {date} {kind}{more} {len(block)}\n".encode("utf-8", "surrogatepass") + block + b"\n")
        at += len(out[-1])
    return b"".join(out)


def read_arc(data: bytes) -> Iterator[ArcRecord]:
    """Records after the version block, whose field line tells how to read their headers."""
    names, at = FIELDS[1].split(), 0
    while at < len(data):
        if data[at : at + 1] in b"\r\n":  # blank lines between records
            at += 1
            continue
        end = data.index(b"\n", at)
        values = data[at:end].decode("utf-8", "replace").split(" ")
        size = int(values[-1])
        block = data[end + 1 : end + 1 + size]
        if len(block) < size:
            raise ValueError("an ARC record ends before its declared length")
        if values[0].startswith("filedesc:"):
            names = block.decode().splitlines()[1].split()
        elif len(values) != len(names):
            raise ValueError(f"an ARC header has {len(values)} fields, not {len(names)}")
        else:
            yield ArcRecord(dict(zip(names, values, strict=True)), block)
        at = end + 1 + size


def record_id(url: str, date: str, payload_digest: str) -> str:
    """The same identifier whenever the same record is converted."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{date} {payload_digest} {url}')}>"


def to_warc(record: ArcRecord, first: tuple[int, str] | None = None) -> str:
    """A response record, or a revisit without its payload if ``first`` (page, id) holds an equal one."""
    url, date = record.fields["URL"], record.fields["Archive-date"]
    head, _, payload = record.block.partition(b"\r\n\r\n")
    own = digest(payload)
    block = head + b"\r\n\r\n" + (b"" if first else payload)
    lines = {
        "WARC-Type": "revisit" if first else "response",
        "WARC-Record-ID": record_id(url, date, own),
        "WARC-Date": re.sub(r"(....)(..)(..)(..)(..)(..)", r"\1-\2-\3T\4:\5:\6Z", date),
        "WARC-Target-URI": url,
        "WARC-IP-Address": record.fields["IP-address"],
        "WARC-Payload-Digest": f"sha1:{own}",
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Payload-Length": str(len(payload)),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if first:
        lines |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  "WARC-Refers-To": first[1], "Refers-To-Page": str(first[0])}
    return "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in lines.items()) + "\r\n" + block.decode("utf-8", "surrogatepass") + "\r\n\r\n"


def read_warc(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record, by declared lengths; block digests are checked."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        version, *lines = data[at:end].decode("utf-8", "surrogatepass").split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError("not a WARC record")
        fields = dict(x.split(": ", 1) for x in lines)
        at = end + 4 + int(fields["Content-Length"])
        block = data[end + 4 : at]
        if fields["WARC-Block-Digest"] != f"sha1:{digest(block)}":
            raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
        yield fields, block
        at += 4


def _response(page_id: int, html: str | None) -> bytes:
    return f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nX-Page: {page_id}\r\n\r\n{html or ''}".encode("utf-8", "surrogatepass")


def write_pages(pages: DataFrame, path: str, date: str = "19700101000000", version: int = 1, least: int = 0, per_file: int = 2000) -> None:
    """Archive ``pages`` (page_id, url, html) as WARC files of ``per_file`` records at most.

    Pages pass through the ARC form that older crawls are kept in.  Of equal payloads of ``least`` bytes or
    more the one with the smallest page_id is written in full and the others revisit it.  Null html is an empty payload, a null url is ``-``.
    """
    html = F.coalesce("html", F.lit(""))
    own = pages.select("page_id", F.coalesce("url", F.lit("-")).alias("url"), "html", F.sha1(html.cast("binary")).alias("sum"), F.octet_length(html).alias("size"))
    first = own.where(F.col("size") >= least).groupBy("sum").agg(F.min(F.struct("page_id", "url")).alias("first"), F.count("*").alias("n"))
    # As text, since pandas turns a column of long values with nulls into floating point.
    first = stored(first.where("n > 1").select("sum", F.col("first.page_id").cast("string").alias("first_page"), F.col("first.url").alias("first_url")),
                   "repeated-payloads")

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in parts:
            for at in range(0, len(pdf), 100):
                rows = pdf.iloc[at : at + 100]
                arc = write_arc([(u, date, _response(i, h)) for i, u, h in zip(rows["page_id"], rows["url"], rows["html"], strict=True)], version)
                out = []
                for record, page, original, url in zip(read_arc(arc), rows["page_id"], rows["first_page"], rows["first_url"], strict=True):
                    again = None
                    if original is not None and int(original) != page:
                        payload = record.block.partition(b"\r\n\r\n")[2]
                        again = int(original), record_id(url, date, digest(payload))
                    out.append(to_warc(record, again)[:-1])  # the text writer ends each row with the last line feed
                yield pd.DataFrame({"value": out})

    rows = own.join(first, (own["sum"] == first["sum"]) & (F.col("size") >= least), "left").select("page_id", "url", "html", "first_page", "first_url")
    rows.mapInPandas(run, "value string").write.option("maxRecordsPerFile", per_file).text(path)


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to) of every record in a folder of WARC files."""

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in parts:
            for data in pdf["content"]:
                rows = []
                for f, block in read_warc(data):
                    page = int(re.search(rb"\r\nX-Page: (-?\d+)\r\n", block)[1])
                    first = f.get("Refers-To-Page")
                    rows.append((page, int(f["Payload-Length"]), f["WARC-Payload-Digest"].removeprefix("sha1:"), f["WARC-Type"], first and int(first)))
                out = pd.DataFrame(rows, columns=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])
                yield out.astype({"refers_to": "Int64"})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    return files.mapInPandas(run, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive ``pages`` and list what the archives give back."""
    path = fresh_dir(spark, "warc")
    write_pages(spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    return read_pages(spark, path)
