"""Web archives: written as WARC 1.1 by Spark's text writer; versions 1.0 and 1.1 are read back in splits.

A record ends with an empty line and the next one starts with ``WARC/1.``,
but a payload may contain the same bytes.  So the reader treats every place
where they occur as a candidate, and each candidate's header tells where its
successor would start.  Only candidates on the chain from the start of the
file are records.  Stretches where each candidate leads to the next one are
taken as a whole; the jumps between stretches are followed by pointer
doubling, so the passes grow with the logarithm of the false candidates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.config import materialize, work_dir
from tidewater.sources.tables import read_table

LINE = "\r\n"
#: What every record starts with, and the whole first line of those written here.
VERSION, MAGIC = "WARC/1.", "WARC/1.1" + LINE
RECORD_END = LINE * 2
#: Records in one archive file.
FILE_RECORDS = 100_000


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in bare upper-case base32: four digits for every five of the hexadecimal form."""
    groups = [F.lpad(F.conv(F.substring(F.sha1(payload), k, 5), 16, 32), 4, "0") for k in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0, date: str = "2000-01-01T00:00:00Z") -> None:
    """Write ``page_id, url, html`` as one record each; null html is an empty payload.

    Of equal payloads of at least ``least_bytes``, the page with the largest id
    is a response and the others are revisits that refer to it.  A repeated
    row is written again with the same type.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("payload"), base32_sha1(payload.cast("binary")).alias("digest"))
    # Only digests that occur twice; a table this light lets Spark join without moving the payloads.
    twice = materialize(rows.where(F.octet_length("payload") >= least_bytes).groupBy("digest")
                        .agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n"), "digests")
    revisit = F.coalesce(F.col("page_id") < F.col("original"), F.lit(False))
    uri = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    fields = [("WARC-Type", F.when(revisit, "revisit").otherwise("response")), ("WARC-Record-ID", uri("page_id")),
              ("WARC-Date", F.lit(date)), ("WARC-Target-URI", F.regexp_replace("url", r"\s", "%20")),
              ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
              ("WARC-Refers-To", F.when(revisit, uri("original"))),
              ("X-Payload-Length", F.octet_length("payload").cast("string")), ("Content-Type", F.lit("text/html")),
              ("Content-Length", F.when(revisit, 0).otherwise(F.octet_length("payload")).cast("string"))]
    header = F.concat_ws(LINE, *(F.concat(F.lit(f"{name}: "), value) for name, value in fields))
    record = F.concat(F.lit(MAGIC), header, F.lit(RECORD_END), F.when(revisit, "").otherwise(F.col("payload")))
    (rows.join(twice, "digest", "left").select(record.alias("value"))
     .write.option("lineSep", RECORD_END).option("maxRecordsPerFile", FILE_RECORDS).text(path))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """``header, payload_bytes, payload_digest`` of every record; both are of the bytes in the archive.

    Raises ValueError if the records of a file do not lead from its start to its end, as with a wrong length.
    """
    between = RECORD_END + VERSION
    # Two hashes and the size name a piece by its content: where it stands depends on how Spark splits the file.
    name = ["hash_a", "hash_b", "size"]
    pieces = (spark.read.option("lineSep", between).text(path)
              .withColumns({"hash_a": F.xxhash64("value"), "hash_b": F.hash("value"), "size": F.octet_length("value").cast("long")}))
    text = F.when(F.col("value").startswith(VERSION), F.substring("value", len(VERSION) + 1, 2 ** 31 - 1)).otherwise(F.col("value"))
    header = F.substring_index("value", RECORD_END, 1)
    length = F.regexp_extract("header", r"(?i)(?:^|\n)Content-Length: *(\d{1,18})", 1).try_cast("long")
    body = F.expr(f"substring(cast(value as binary), cast(octet_length(header) + {len(RECORD_END)} + 1 as int), cast(length as int))")
    candidates = (pieces.withColumns({"file": F.col("_metadata.file_path"), "block": F.col("_metadata.file_block_start"),
                                      "row": F.monotonically_increasing_id()})
                  .withColumn("lead", F.when(F.col("value").startswith(VERSION), len(VERSION)).otherwise(0))
                  .withColumn("value", text).withColumn("header", header).withColumn("length", length)
                  .select("file", "block", "row", *name, "lead", "header", "length", F.octet_length(body).alias("found"),
                          base32_sha1(body).alias("digest")))
    order = Window.partitionBy("file").orderBy("block", "row")    # a file holds a bounded number of records
    before = F.coalesce(F.sum(F.col("size") + len(between)).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    end = F.col("at") + F.octet_length("header") + len(RECORD_END) + F.col("length") + len(between)
    placed = (candidates.withColumn("before", before).withColumn("at", F.col("before") + F.col("lead")).withColumn("next", end)
              .withColumn("jump", F.coalesce(F.lag("next").over(order) != F.col("at"), F.lag("at").over(order).isNotNull()))
              .withColumn("stretch", F.sum(F.col("jump").cast("int")).over(order)))
    placed = materialize(placed.drop("lead", "jump", "block", "row"), "candidates")

    on_chain = _reached(placed)
    records = (placed.join(on_chain, ["file", "stretch"], "left")
               .withColumn("start", F.when(F.col("at") >= F.col("entry"), F.col("at")))
               .withColumn("record", F.last("start", True).over(Window.partitionBy("file").orderBy("at"))))
    # The last record ends like all others, but no next one follows.
    ends = records.groupBy("file").agg(F.max(F.col("before") + F.col("size")).alias("end"),
                                       (F.max(F.when(F.col("start").isNotNull(), F.col("next"))) - len(VERSION)).alias("last"))
    broken = [r["file"] for r in ends.where(~F.col("end").eqNullSafe(F.col("last"))).select("file").limit(5).collect()]
    if broken:
        raise ValueError(f"records do not lead to the end of these archives: {', '.join(broken)}")
    whole = records.where("start is not null and found = length").select("header", "length", "digest")
    # A payload that holds the separator itself came in several pieces.
    parts = materialize(records.join(records.where("start is not null and found < length").select(
        "file", F.col("start").alias("record")), ["file", "record"], "left_semi").select(
        "file", *name, "record", "at", "header", "length"), "parts")
    if parts.isEmpty():
        return _columns(whole)
    texts = pieces.join(parts.select(*name).distinct(), name, "left_semi").dropDuplicates(name).select(*name, text.alias("value"))
    joined = (parts.join(texts, name).groupBy("file", "record").agg(
        F.array_sort(F.collect_list(F.struct("at", "value", "header", "length"))).alias("parts"))
        .select(F.array_join("parts.value", between).alias("value"), F.col("parts")[0]["header"].alias("header"),
                F.col("parts")[0]["length"].alias("length")))
    return _columns(whole.union(joined.select("header", "length", base32_sha1(body).alias("digest"))))


def _columns(records: DataFrame) -> DataFrame:
    return records.select("header", F.col("length").alias("payload_bytes"), F.col("digest").alias("payload_digest"))


def _reached(placed: DataFrame) -> DataFrame:
    """``file, stretch, entry``: where the chain from the file's start enters each stretch it meets."""
    exits = placed.groupBy("file", "stretch").agg(F.max_by("next", "at").alias("to"), F.min("at").alias("first"))
    starts = exits.where("stretch = 0").select("file", F.col("first").alias("at"), "stretch", "to")
    landings = (exits.select("file", F.col("to").alias("at")).distinct().join(placed.select("file", "at", "stretch"), ["file", "at"])
                .join(exits.select("file", "stretch", "to"), ["file", "stretch"]).select("file", "at", "stretch", "to"))
    places = materialize(starts.union(landings), "places")
    reached, leap = starts.select("file", "at"), places.select("file", "at", "to")
    if places.groupBy("file").count().where("count > 1").isEmpty():    # every file is one stretch
        return starts.select("file", "stretch", F.col("at").alias("entry"))
    n = reached.count()
    while True:    # before pass k, ``leap`` goes 2 ** k jumps on and ``reached`` has all places nearer than that
        on = leap.join(reached, ["file", "at"]).select("file", F.col("to").alias("at"))
        reached = materialize(reached.union(on).distinct(), "reached")
        grown = reached.count()
        if grown == n:
            break
        n = grown
        onward = leap.select("file", F.col("at").alias("to"), F.col("to").alias("beyond"))
        leap = materialize(leap.join(onward, ["file", "to"]).select("file", "at", F.col("beyond").alias("to")), "leaps")
    return places.join(reached, ["file", "at"]).groupBy("file", "stretch").agg(F.min("at").alias("entry"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to archives in the shared folder and list what the archives hold.

    Returns ``page_id, payload_bytes, payload_digest, record_type, refers_to``.
    """
    path = work_dir(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), path)
    field = lambda name, value: F.regexp_extract("header", rf"(?:^|\n){name}: {value}", 1)
    revisit = F.col("record_type") == "revisit"
    return (read_archives(spark, path).withColumn("record_type", field("WARC-Type", r"(\w+)"))
            .select(field("WARC-Record-ID", r"<urn:page:(-?\d+)>").try_cast("long").alias("page_id"),
                    F.when(revisit, field("X-Payload-Length", r"(\d+)").try_cast("long")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
                    F.when(revisit, field("WARC-Payload-Digest", r"sha1:(\w+)")).otherwise(F.col("payload_digest")).alias("payload_digest"),
                    "record_type", field("WARC-Refers-To", r"<urn:page:(-?\d+)>").try_cast("long").alias("refers_to")))
