"""Web archives: write pages as WARC records, and read archives split over many tasks.

Writing: Spark's text writer ends every row with the two line breaks that end
a WARC record, so each output file is a plain WARC file on any file system
that Spark can write to. Pages with equal payloads are stored once; the others
are revisit records that name the stored page.

Reading: files are split by byte ranges, so a task starts in the middle of a
file and can't know whether the record mark it sees starts a record or lies
inside a page. Each mark is a candidate record. Its header gives the offset of
the record that would follow. Starting from the beginning of each file, only
candidates that this chain reaches are records. Tasks first follow the chains
inside their own byte range; pointer jumping, which doubles the distance in
each round, then joins the ranges.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from amity.llm.common import salted_left_join, staged
from amity.session import fresh_path

MARK = "WARC/1.0\r\n"
RECORD_END = "\r\n\r\n"
#: Payloads from this size on are stored once and revisited.
REVISIT_FROM = 1000
#: Tables of ids up to this length are sent to every task (two numbers a row).
BROADCAST_ROWS = 1_000_000


def archive_records(pages: DataFrame, revisit_from: int = REVISIT_FROM) -> DataFrame:
    """The WARC text of every page: ``page_id`` and ``record``, without the record's end.

    ``pages`` has ``page_id``, ``url`` and ``html``; a null page is empty and a
    null address gives a record without one. Among pages with equal payloads
    of at least ``revisit_from`` bytes the one with the largest ``page_id`` is
    a response and the others refer to it. Rows are expected once per
    ``page_id``; a repeated row gives a repeated record.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    digest = F.sha1(F.col("payload").cast("binary"))
    rows = pages.select("page_id", "url", payload.alias("payload"))
    large = rows.where(F.octet_length("payload") >= revisit_from).select("page_id", digest.alias("digest"))
    stored = (large.groupBy("digest").agg(F.max("page_id").alias("stored_as"), F.min("page_id").alias("least"))
              .where("stored_as > least").drop("least"))
    # A digest may be shared by a large part of all pages, so its rows are dealt over several tasks.
    revisits = staged(salted_left_join(large, stored, ["digest"], F.col("page_id"))
                      .where("stored_as != page_id").select("page_id", "stored_as").distinct(), "warc-revisits")
    # Few pages are revisits as a rule; then the pages themselves needn't be shuffled.
    few = revisits.count() <= BROADCAST_ROWS
    marked = rows.join(F.broadcast(revisits) if few else revisits, "page_id", "left").withColumns(
        {"revisit": F.col("stored_as").isNotNull() & (F.octet_length("payload") >= revisit_from), "digest": digest})

    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))

    body = F.when(F.col("revisit"), F.lit("")).otherwise(F.col("payload"))
    # Addresses come from pages: a line break in one must not end its header line.
    address = F.regexp_replace("url", "[\\r\\n]+", "%0A")
    return marked.select("page_id", F.concat(
        F.lit(MARK),
        line("WARC-Type", F.when(F.col("revisit"), F.lit("revisit")).otherwise(F.lit("response"))),
        line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))),
        F.coalesce(line("WARC-Target-URI", address), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(F.col("revisit"), line("WARC-Refers-To", F.concat(
            F.lit("<urn:page:"), F.col("stored_as").cast("string"), F.lit(">")))).otherwise(F.lit("")),
        line("Content-Type", F.lit("text/html")),
        line("Content-Length", F.octet_length(body).cast("string")),
        F.lit("\r\n"), body).alias("record"))


def write_archives(pages: DataFrame, path: str, revisit_from: int = REVISIT_FROM) -> None:
    """Write the pages as WARC files into the new folder ``path``."""
    archive_records(pages, revisit_from).select("record").write.option("lineSep", RECORD_END).text(path)


def _scan(spark: SparkSession, path: str) -> DataFrame:
    """The bytes between record marks: ``value``, its digest ``piece``, and where a task found it.

    ``block`` and ``n``, which numbers the pieces of a byte range in file
    order, hold for one scan only: Spark may split the files otherwise in the
    next. ``piece`` names the same bytes in every scan.
    """
    return spark.read.option("lineSep", MARK).text(path).select(
        "value", F.sha2(F.col("value").cast("binary"), 256).alias("piece"), F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("n"))


def _with_bytes(found: DataFrame, scan: DataFrame) -> DataFrame:
    """Add to rows with a ``piece`` its bytes as ``value``, from a new scan.

    Pieces with equal bytes are read as one, so copies of a page are joined to
    a single row. Few wanted pieces are sent to every task.
    """
    wanted = found.select("piece").distinct()
    wanted = F.broadcast(wanted) if wanted.count() <= BROADCAST_ROWS // 10 else wanted
    values = (scan.select("piece", F.col("value").cast("binary").alias("value")).join(wanted, "piece", "left_semi")
              .groupBy("piece").agg(F.first("value").alias("value")))
    return found.join(values, "piece")


def _candidates(scan: DataFrame) -> DataFrame:
    """Every record mark of every file as a possible record, without the payload.

    Columns: ``piece``, ``file``, ``block`` (where the byte range of the task
    starts), ``at`` (offset of the mark), ``next`` (offset after the record
    that the header describes, null if it isn't a header), the header's
    fields, ``skip`` (bytes of the header), ``content`` (bytes of the payload)
    and ``whole`` (no mark lies inside the payload).
    """
    mark = F.lit(len(MARK)).cast("long")
    number = lambda name, digits: F.expr(f"try_cast(regexp_extract(head, '(?m)^{name}{digits}', 1) as long)")
    text = lambda name, rest: F.nullif(F.regexp_extract("head", f"(?m)^{name}: {rest}", 1), F.lit(""))
    rows = (scan
            .withColumns({"size": F.octet_length("value") + mark, "head": F.substring_index("value", RECORD_END, 1)})
            .withColumns({"skip": F.octet_length("head") + F.lit(len(RECORD_END)),
                          "content": number("Content-Length", ": ([0-9]+)"),
                          "record_type": text("WARC-Type", "([a-z]+)"),
                          "url": text("WARC-Target-URI", "([^\\r\\n]*)"),
                          "declared_sha1": text("WARC-Payload-Digest", "sha1:([0-9a-f]+)"),
                          "page_id": number("WARC-Record-ID", ": <urn:page:(-?[0-9]+)>"),
                          "refers_to": number("WARC-Refers-To", ": <urn:page:(-?[0-9]+)>")})
            .withColumn("whole", F.coalesce(F.col("size") - mark >= F.col("skip") + F.col("content"), F.lit(False)))
            .withColumn("payload_sha1", F.when(F.col("whole"), F.sha1(F.expr(
                "substring(cast(value as binary), cast(skip + 1 as int), cast(content as int))"))))
            .drop("head", "value"))
    rows = staged(rows, "warc-candidates")
    # Offsets are sums of sizes: over the ranges before this one, and over the marks before in the same range.
    bases = rows.groupBy("file", "block").agg(F.sum("size").alias("bytes")).select("file", "block", F.coalesce(
        F.sum("bytes").over(Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("base"))
    before = F.sum("size").over(Window.partitionBy("file", "block").orderBy("n")) - F.col("size")
    return (rows.withColumn("before", before).join(bases, ["file", "block"])
            .withColumn("at", F.col("base") + F.col("before") - mark).where("at >= 0")
            .withColumn("next", F.col("at") + mark + F.col("skip") + F.col("content") + F.lit(len(RECORD_END)))
            .drop("size", "base", "before", "n"))


def _exits(links: pd.DataFrame) -> pd.DataFrame:
    """Where the chain from each candidate leaves the byte range."""
    links = links.sort_values("at")
    leaves: dict[int, int] = {}
    for at, following in zip(links["at"].tolist()[::-1], links["next"].tolist()[::-1]):
        leaves[at] = leaves.get(following, following)
    return links.assign(exit=[leaves[at] for at in links["at"].tolist()])[["file", "at", "exit"]]


def _reached(links: pd.DataFrame, entries: pd.DataFrame) -> pd.DataFrame:
    """The candidates of one byte range that the chain passes, given where it enters."""
    following = dict(zip(links["at"].tolist(), links["next"].tolist()))
    reached: set[int] = set()
    for at in entries["at"].tolist():
        while at in following and at not in reached:
            reached.add(at)
            at = following[at]
    return links[links["at"].isin(reached)][["file", "block", "at"]]


def record_starts(links: DataFrame) -> DataFrame:
    """The candidates that a chain from the start of their file reaches.

    ``links`` has ``file``, ``block``, ``at`` and ``next``. A range's chains
    end where they leave it, so only offsets at which some chain enters
    another range take part in the pointer jumping. Every round doubles the
    number of ranges that a jump spans; it stops when no new entry is found.
    """
    links = links.where("next is not null")
    exits = links.groupBy("file", "block").applyInPandas(_exits, "file string, at long, exit long")
    entered = exits.select("file", F.col("exit").alias("at")).distinct()
    first = links.where("at = 0").select("file", "at")
    jumps = staged(exits.join(entered.union(first).distinct(), ["file", "at"]), "warc-jumps")
    reached, count = staged(first, "warc-entries"), -1
    while (now := reached.count()) > count:
        count = now
        ahead = jumps.join(reached, ["file", "at"]).select("file", F.col("exit").alias("at"))
        reached = staged(reached.union(ahead).distinct(), "warc-entries")
        onward = jumps.select("file", F.col("at").alias("exit"), F.col("exit").alias("further"))
        jumps = staged(jumps.join(onward, ["file", "exit"]).select("file", "at", F.col("further").alias("exit")),
                       "warc-jumps")
    entries = staged(links.join(reached, ["file", "at"]).select("file", "block", "at"), "warc-entries")
    return links.groupBy("file", "block").cogroup(entries.groupBy("file", "block")).applyInPandas(
        _reached, "file string, block long, at long")


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Records of all WARC files in a folder, in no order.

    Columns: ``page_id``, ``record_type``, ``url``, ``refers_to``,
    ``declared_sha1``, ``payload_bytes``, ``payload_sha1`` (of the bytes read)
    and, with ``payloads``, the binary ``payload``. Record marks inside a
    payload belong to it. Bytes after a broken record, up to the end of its
    file, are not records.
    """
    fields = ["page_id", "record_type", "url", "refers_to", "declared_sha1"]
    scan = _scan(spark, path)
    found = staged(_candidates(scan), "warc-candidates")
    starts = record_starts(found.select("file", "block", "at", "next")).withColumn("record", F.lit(True))
    found = staged(found.join(starts, ["file", "block", "at"], "left"), "warc-records")
    plain = found.where("record and whole")
    records = plain.select(*fields, F.col("content").alias("payload_bytes"), "payload_sha1")
    if payloads:
        records = _with_bytes(plain, scan).select(
            *fields, F.col("content").alias("payload_bytes"), "payload_sha1",
            F.expr("substring(value, cast(skip + 1 as int), cast(content as int)) as payload"))

    # Payloads that hold marks: put the pieces together again.
    odd = found.where("record is null or not whole")
    if odd.isEmpty():
        return records
    start = F.last(F.when(F.col("record"), F.col("at")), ignorenulls=True).over(
        Window.partitionBy("file").orderBy("at"))
    head = lambda name: F.max(F.when(F.col("record"), F.col(name))).alias(name)
    joined = (_with_bytes(odd.withColumn("start", start).where("start is not null"), scan)
              .groupBy("file", "start").agg(*map(head, [*fields, "content", "skip"]),
                                            F.array_sort(F.collect_list(F.struct("at", "value"))).alias("parts"))
              .withColumn("bytes", F.aggregate("parts", F.lit(b""), lambda all, p: F.concat(all, F.lit(MARK.encode()), p["value"])))
              .withColumn("payload", F.expr(f"substring(bytes, cast({len(MARK)} + skip + 1 as int), cast(content as int))")))
    return records.union(joined.select(
        *fields, F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha1("payload").alias("payload_sha1"),
        *["payload"] * payloads))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Give revisit records the payload size and digest of the record they refer to.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``
    and ``refers_to``. A revisit of a missing record keeps its declared digest
    and has a null size.
    """
    narrow = records.select("page_id", "record_type", "refers_to", "declared_sha1", "payload_bytes", "payload_sha1")
    responses = narrow.where("record_type = 'response'")
    stored = responses.select(F.col("page_id").alias("refers_to"), F.col("payload_bytes").alias("stored_bytes"),
                              F.col("payload_sha1").alias("stored_sha1")).dropDuplicates(["refers_to"])
    revisits = salted_left_join(narrow.where("record_type = 'revisit'"), stored, ["refers_to"], F.col("page_id"))
    return responses.select("page_id", "payload_bytes", F.col("payload_sha1").alias("payload_digest"),
                            "record_type", "refers_to").union(revisits.select(
        "page_id", "stored_bytes", F.coalesce("stored_sha1", "declared_sha1"), "record_type", "refers_to"))


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write the pages to new archives in the shared folder, read them back and list their records."""
    path = fresh_path(pages.sparkSession, "warc")
    write_archives(pages, path)
    return resolve_revisits(read_archives(pages.sparkSession, path, payloads=False))
