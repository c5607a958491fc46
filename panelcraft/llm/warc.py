"""Web archives (WARC 1.1) written and read by Spark's text files, in records of bounded size.

A payload too long for one record goes on in continuation records, so no record grows with
its page. A payload is also cut inside any text that looks like the start of a record;
files can therefore be split at that text and read in parallel. Reading gives a table of
records and chunk numbers. Payloads in one chunk are digested in place; longer ones stream
through a digest chunk by chunk and are never put together.

Null pages are written with an empty payload and null addresses as ``about:blank``. Of
repeated page ids each row gets its own record; the first of equal payloads is the one with
the smallest page id, and rows that tie on it are all written in full.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft.session import checkpoint_dir, cut_lineage

START = "WARC/1.1\r\n"
BREAK = "\r\n\r\n"
CHUNK_CHARS = 1 << 20
MIN_REVISIT_BYTES = 100
DATE = "1970-01-01T00:00:00Z"


def _chunks(payload: Column, chunk_chars: int) -> Column:
    """The payload in order, in parts that are short and hold no start of a record."""
    pieces = F.split(payload, r"(?<=WARC/1\.)(?=1\r\n)")
    short = lambda piece: F.transform(
        F.sequence(F.lit(0), F.floor((F.greatest(F.length(piece), F.lit(1)) - 1) / chunk_chars)),
        lambda i: F.substring(piece, (i * chunk_chars + 1).cast("int"), F.lit(chunk_chars)),
    )
    simple = (F.length(payload) <= chunk_chars) & ~F.contains(payload, F.lit(START))
    return F.when(simple, F.array(payload)).otherwise(F.flatten(F.transform(pieces, short)))


def _fields(**named: Column | str) -> Column:
    """Header lines; fields whose value is null are left out."""
    lines = [F.concat(F.lit(k.replace("_", "-") + ": "), v if isinstance(v, Column) else F.lit(v)) for k, v in named.items()]
    return F.concat(F.concat_ws("\r\n", *lines), F.lit(BREAK))


def write_archive(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", html: str = "html", chunk_chars: int = CHUNK_CHARS, compression: str = "gzip") -> None:
    """Write each page as a response record or, where a smaller id has the same payload, as a revisit."""
    payload = F.coalesce(F.col(html), F.lit(""))
    rows = pages.select(
        F.col(page_id).cast("string").alias("id"),
        F.col(page_id).alias("order"),
        F.regexp_replace(F.coalesce(F.col(url), F.lit("about:blank")), r"[\x00-\x20]", "%20").alias("url"),
        payload.alias("payload"),
        F.octet_length(payload).alias("bytes"),
        F.sha2(payload, 256).alias("digest"),
    )
    firsts = (
        rows.where(F.col("bytes") >= MIN_REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.min("order").alias("first"), F.count("*").alias("copies"))
        .where("copies > 1")
        .select("digest", "first")
    )
    known = rows.join(cut_lineage(firsts), "digest", "left").withColumn("revisit", F.coalesce(F.col("order") > F.col("first"), F.lit(False)))
    parts = known.withColumn("row", F.monotonically_increasing_id()).select(
        "*", F.posexplode(F.when(F.col("revisit"), F.array(F.lit(""))).otherwise(_chunks(F.col("payload"), chunk_chars))).alias("number", "chunk"),
        F.when(F.col("revisit"), 1).otherwise(F.size(_chunks(F.col("payload"), chunk_chars))).alias("chunks"),
    )
    begins, name = F.col("number") == 0, F.concat(F.lit("<urn:page:"), F.col("id"), F.lit(">"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\n"), _fields(Content_Type="text/html; charset=utf-8", Content_Length=F.col("bytes").cast("string")))
    block = F.when(begins, F.concat(http, F.col("chunk"))).otherwise(F.col("chunk"))
    long, last = F.col("chunks") > 1, F.col("number") == F.col("chunks") - 1
    head = _fields(
        WARC_Type=F.when(F.col("revisit"), "revisit").when(begins, "response").otherwise("continuation"),
        WARC_Record_ID=F.when(begins, name).otherwise(F.concat(F.lit("<urn:page:"), F.col("id"), F.lit(":"), F.col("number") + 1, F.lit(">"))),
        WARC_Date=DATE,
        WARC_Target_URI=F.col("url"),
        WARC_Page_ID=F.col("id"),
        WARC_Row=F.col("row").cast("string"),
        WARC_Payload_Digest=F.when(begins, F.concat(F.lit("sha256:"), F.col("digest"))),
        WARC_Refers_To=F.when(F.col("revisit"), F.concat(F.lit("<urn:page:"), F.col("first").cast("string"), F.lit(">"))),
        WARC_Profile=F.when(F.col("revisit"), "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        WARC_Segment_Number=F.when(long, (F.col("number") + 1).cast("string")),
        WARC_Segment_Origin_ID=F.when(~begins, name),
        WARC_Segment_Total_Length=F.when(long & last, (F.octet_length(http) + F.col("bytes")).cast("string")),
        Content_Type=F.when(begins, "application/http; msgtype=response"),
        Content_Length=F.octet_length(block).cast("string"),
    )
    parts.select(F.concat(F.lit(START), head, block)).write.option("lineSep", BREAK).option("compression", compression).text(path)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Chunks of records: page id, row, type, chunk number, chunk and what the first chunk's headers say."""
    record = spark.read.option("lineSep", START).text(path).where("value != ''")
    head = F.substring_index("value", BREAK, 1)
    field = lambda name: F.nullif(F.regexp_extract(F.col("head"), rf"(?:^|\n){name}: <?(?:urn:page:|sha256:)?([^\r\n>]*)", 1), F.lit(""))
    rest = lambda text, before: F.substring(text, F.length(before) + F.lit(len(BREAK) + 1), F.length(text))
    split = record.select(head.alias("head"), rest(F.col("value"), head).alias("block")).withColumn(
        "block", F.substring(F.col("block"), F.lit(1), F.length("block") - F.lit(len(BREAK)))
    )
    http = F.when(field("WARC-Type") != "continuation", F.substring_index("block", BREAK, 1))
    return split.select(
        field("WARC-Page-ID").alias("page_id"),
        field("WARC-Row").cast("long").alias("row"),
        field("WARC-Type").alias("type"),
        F.coalesce(field("WARC-Segment-Number").cast("int"), F.lit(0)).alias("number"),
        field("WARC-Refers-To").alias("refers_to"),
        field("WARC-Payload-Digest").alias("digest"),
        F.regexp_extract(http, r"Content-Length: (\d+)", 1).try_cast("long").alias("bytes"),
        F.when(http.isNull(), F.col("block")).otherwise(rest(F.col("block"), http)).alias("chunk"),
    )


def _stream_digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Length and digest of payloads whose chunks arrive in order, one chunk in hand at a time."""
    at, size, digest = None, 0, hashlib.sha256()
    names = ["page_id", "row", "payload_bytes", "payload_digest"]
    for batch in batches:
        done = []
        for page, row, chunk in zip(batch["page_id"], batch["row"], batch["chunk"]):
            if (page, row) != at:
                if at:
                    done.append((*at, size, digest.hexdigest()))
                at, size, digest = (page, row), 0, hashlib.sha256()
            data = chunk.encode()
            size += len(data)
            digest.update(data)
        yield pd.DataFrame(done, columns=names)
    if at:
        yield pd.DataFrame([(*at, size, digest.hexdigest())], columns=names)


def payloads(records: DataFrame) -> DataFrame:
    """One row per page: payload_bytes, payload_digest, record_type and refers_to."""
    whole = records.where("number = 0").select(
        "page_id",
        F.when(F.col("type") == "revisit", F.col("bytes")).otherwise(F.octet_length("chunk").cast("long")).alias("payload_bytes"),
        F.when(F.col("type") == "revisit", F.col("digest")).otherwise(F.sha2("chunk", 256)).alias("payload_digest"),
        F.col("type").alias("record_type"),
        "refers_to",
    )
    chunked = (
        records.where("number > 0")
        .select("page_id", "row", "number", "chunk")
        .repartition("page_id", "row")
        .sortWithinPartitions("page_id", "row", "number")
        .mapInPandas(_stream_digests, "page_id string, row long, payload_bytes long, payload_digest string")
        .select("page_id", "payload_bytes", "payload_digest", F.lit("response").alias("record_type"), F.lit(None).cast("string").alias("refers_to"))
    )
    return whole.unionByName(chunked)


def archive_round_trip(pages: DataFrame, page_id: str = "page_id", chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """Write all pages to a fresh archive in the shared checkpoint folder and report what reads back."""
    spark = pages.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/archives/{uuid.uuid4().hex}"
    write_archive(pages, path, page_id, chunk_chars=chunk_chars)
    kind = pages.schema[page_id].dataType
    return payloads(read_records(spark, path)).withColumns({"page_id": F.col("page_id").cast(kind), "refers_to": F.col("refers_to").cast(kind)})
