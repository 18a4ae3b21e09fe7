"""Web archives (WARC) with Zstandard: one frame per record and a shared dictionary.

An archive begins with a skippable frame that holds the dictionary, then every record is a
frame of its own, so records can be read one by one and still compress as if together. The
archives are written and read by Spark's text source, which takes any store Spark can reach:
its line separator is here a complete skippable frame, which every Zstandard reader passes over
and which lets Spark split large archives between records.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.rows import read_corpus, saved
from tidemark.session import new_run_dir

# Leads the frame that holds an archive's dictionary.
DICTIONARY_MAGIC = struct.pack("<I", 0x184D2A5D)
# A skippable frame of one byte (magic 0x184D2A50, length 1), whose bytes are all ASCII.
SEPARATOR = "P*M\x18\x01\x00\x00\x00\n"
SMALLEST_SHARED = 100


def plan_records(pages: DataFrame) -> DataFrame:
    """``(page_id, url, payload, digest, refers_to)``: what to write for each page.

    Pages with equal payloads of at least ``SMALLEST_SHARED`` bytes are written once, by the
    smallest page id; the others refer to it. A NULL html is an empty payload.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), payload.alias("payload"),
                        F.sha2(payload, 256).alias("digest"), F.octet_length(payload).alias("size"))
    shared = saved(pages.select("page_id", F.sha2(payload, 256).alias("digest"), F.octet_length(payload).alias("size"))
                   .where(F.col("size") >= SMALLEST_SHARED).groupBy("digest")
                   .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").select("digest", "first"))
    return (rows.join(shared, "digest", "left")
            .withColumn("refers_to", F.when(F.col("first") != F.col("page_id"), F.col("first")))
            .withColumn("payload", F.when(F.col("refers_to").isNull(), F.col("payload"))).drop("first"))


def build_dictionary(pages: DataFrame, samples: int = 400, sample_bytes: int = 16_384, size: int = 65_536) -> bytes:
    """A dictionary trained on at most ``samples`` pages, chosen by a hash of the id; each lends
    up to ``sample_bytes`` characters. Empty if there is too little to learn from."""
    # only ids are ranked: every task would send its candidates' whole pages otherwise
    chosen = (pages.where(F.length("html") > 0).select("page_id").distinct()
              .orderBy(F.xxhash64("page_id"), "page_id").limit(samples))
    rows = (pages.join(F.broadcast(chosen), "page_id")
            .select(F.substring("html", 1, sample_bytes).alias("html")).collect())
    texts = [r["html"].encode("utf-8", "replace") for r in rows]
    try:
        return zstandard.train_dictionary(size, texts).as_bytes() if len(texts) > 7 else b""
    except zstandard.ZstdError:
        return b""


def _header(lines: list[tuple[str, object]], first: str) -> bytes:
    return ("\r\n".join([first, *(f"{k}: {v}" for k, v in lines)]) + "\r\n\r\n").encode("utf-8", "replace")


def record(page_id: int, url: str, payload: bytes | None, digest: str, refers_to: int | None, size: int) -> bytes:
    """One WARC record. A revisit keeps the HTTP header of its page and leaves out the body."""
    http = _header([("Content-Type", "text/html; charset=utf-8"), ("Content-Length", size)], "HTTP/1.1 200 OK")
    block = http if refers_to is not None else http + (payload or b"")
    fields: list[tuple[str, object]] = [
        ("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", f"<urn:page:{page_id}>"),
        ("WARC-Target-URI", " ".join(url.split())), ("WARC-Payload-Digest", f"sha256:{digest}")]
    if refers_to is not None:
        fields += [("WARC-Refers-To", f"<urn:page:{refers_to}>"),
                   ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    fields += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(block))]
    return _header(fields, "WARC/1.1") + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, path: str, level: int = 6) -> None:
    """Writes ``pages`` (page_id, url, html) as archives into the new folder ``path``.

    Rows without a page id are left out. An empty table gives no record.
    """
    pages = pages.where(F.col("page_id").isNotNull()).select("page_id", "url", "html")
    dictionary = build_dictionary(pages)
    planned = plan_records(pages)

    def compress(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        learned = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        ways = [zstandard.ZstdCompressor(level=n, dict_data=learned, write_checksum=True) for n in (level, 1, 2, 3, 4, 5)]
        lead = True
        for batch in batches:
            out = []
            if lead and dictionary:
                out.append(DICTIONARY_MAGIC + struct.pack("<I", len(dictionary)) + dictionary)
            lead = False
            for page_id, url, payload, digest, refers_to, size in zip(*(batch[c] for c in batch.columns)):
                raw = record(page_id, url, payload, digest, int(refers_to) if refers_to else None, int(size))
                # a frame that happens to contain the separator is made anew at another level
                out.append(next(f for f in (w.compress(raw) for w in ways) if SEPARATOR.encode() not in f))
            yield pd.DataFrame({"frame": out})

    (planned.select("page_id", "url", "payload", "digest", F.col("refers_to").cast("string"), "size")
     .mapInPandas(compress, "frame binary").select(F.col("frame").cast("string"))
     .write.option("lineSep", SEPARATOR).text(path))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """``(page_id, url, record_type, refers_to, payload_digest, payload_bytes, payload)`` from
    all archives in ``path``. A revisit has no payload; its digest and length come from its
    header, those of a response are taken from the payload itself."""
    frames = spark.read.option("lineSep", SEPARATOR).text(path).select(F.col("value").cast("binary").alias("frame"))
    is_dictionary = F.substring("frame", 1, 4) == F.lit(DICTIONARY_MAGIC)
    dictionaries = [bytes(r["frame"])[8:] for r in frames.where(is_dictionary).distinct().collect()]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import hashlib
        known = {d.dict_id(): d for d in map(zstandard.ZstdCompressionDict, dictionaries)}
        readers = {k: zstandard.ZstdDecompressor(dict_data=d) for k, d in known.items()}
        readers[0] = zstandard.ZstdDecompressor()
        for batch in batches:
            rows = []
            for frame in batch["frame"]:
                raw = readers[zstandard.get_frame_parameters(frame).dict_id].decompress(frame)
                head, _, block = raw.partition(b"\r\n\r\n")
                fields = dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])
                http, _, body = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
                length = dict(line.split(": ", 1) for line in http.decode("utf-8").split("\r\n")[1:])["Content-Length"]
                number = lambda name: int(fields[name][len("<urn:page:"):-1]) if name in fields else None
                full = fields["WARC-Type"] == "response"
                rows.append((number("WARC-Record-ID"), fields["WARC-Target-URI"], fields["WARC-Type"],
                             number("WARC-Refers-To"),
                             hashlib.sha256(body).hexdigest() if full else fields["WARC-Payload-Digest"][len("sha256:"):],
                             len(body) if full else int(length), body if full else None))
            out = pd.DataFrame(rows, columns=["page_id", "url", "record_type", "refers_to", "payload_digest",
                                              "payload_bytes", "payload"])
            yield out.astype({"refers_to": "Int64"})

    return frames.where(~is_dictionary & (F.octet_length("frame") > 0)).mapInPandas(
        read, "page_id bigint, url string, record_type string, refers_to bigint, payload_digest string, "
              "payload_bytes bigint, payload binary")


def archive_round_trip(spark, data_dir: str) -> DataFrame:
    """Archives every page and reports what the archives hold when they are read back."""
    path = new_run_dir(spark, "archives")
    write_archives(read_corpus(spark, data_dir, "pages"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
