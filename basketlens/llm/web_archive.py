"""Web pages as WARC archives, and a merged index of their captures.

``write_archive`` stores a record for each page. Of pages with equal payloads one is stored whole, the
others refer to it. ``read_archive`` reads records back by their stated lengths. ``merge_index`` brings
the captures of all archives into one order by URL key and time: every archive gives locally sorted
runs, ranges of the order are dealt to tasks, and each task merges the runs it gets with a loser tree.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LEAST_REVISIT_BYTES = 1_000
RECORDS_PER_FILE = 5_000
_END = "\r\n\r\n"
_RECORDS = ("record_id string, record_type string, url string, captured_at string, refers_to string, "
            "payload_digest string, payload_bytes bigint, payload binary")


def _line(name: str, value: Column) -> Column:
    """A header line; nothing where the value is null."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def _records(pages: DataFrame, captured_at: Column, id_col: str, url_col: str, html_col: str) -> DataFrame:
    """(record): the text of each page's record, but for the line breaks that end it."""
    html = F.coalesce(F.col(html_col), F.lit(""))
    none = -(1 << 63)  # stands for a null id
    rows = pages.select(F.coalesce(F.col(id_col).cast("bigint"), F.lit(none)).alias("id"), F.col(url_col).alias("url"),
                        captured_at.alias("time"), html.alias("html"), F.sha1(F.encode(html, "UTF-8")).alias("digest"))
    size = F.octet_length("html").cast("bigint")
    groups = rows.filter(size >= LEAST_REVISIT_BYTES).groupBy("digest", "id").agg(F.count("*").alias("n"))
    latest = groups.groupBy("digest").agg(F.max("id").alias("latest"), F.sum("n").alias("n")).filter("n > 1")
    rows = rows.join(groups.select("digest", "id").join(latest.select("digest", "latest"), "digest"), ["digest", "id"], "left")
    copy = F.row_number().over(Window.partitionBy("digest", "id").orderBy("url"))  # above 1 for repeated rows only
    rows = rows.withColumn("revisit", F.coalesce((F.col("id") < F.col("latest")) | (copy > 1) & F.col("latest").isNotNull(), F.lit(False)))
    urn = lambda c: F.when(F.col(c) != none, F.concat(F.lit("<urn:page:"), F.col(c).cast("string"), F.lit(">")))
    head = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), size.cast("string"), F.lit(_END))
    block = F.when(F.col("revisit"), head).otherwise(F.concat(head, F.col("html")))
    url = F.replace(F.replace(F.col("url"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return rows.select(F.concat(
        F.lit("WARC/1.1\r\n"), _line("WARC-Type", F.when(F.col("revisit"), "revisit").otherwise("response")),
        _line("WARC-Record-ID", urn("id")), _line("WARC-Target-URI", url), _line("WARC-Date", F.col("time")),
        _line("WARC-Refers-To", F.when(F.col("revisit"), urn("latest"))),
        _line("WARC-Profile", F.when(F.col("revisit"), "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.lit("Content-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(block).cast("string"), F.lit(_END), block).alias("record"))


def write_archive(pages: DataFrame, path: str, captured_at: Column, id_col: str = "page_id", url_col: str = "url",
                  html_col: str = "html") -> None:
    """Write a record for every row of ``pages`` to gzip-compressed archives in the new folder ``path``.

    The payload is the page in UTF-8, a null page being an empty one. Of rows with equal payloads of
    LEAST_REVISIT_BYTES or more, one with the largest id holds the payload, and the others are revisits
    that refer to it. ``captured_at`` is text as in 2024-01-31T00:00:00Z. An id or URL that is null is
    left out of the record. No rows give archives without records.
    """
    (_records(pages, captured_at, id_col, url_col, html_col).write.option("lineSep", _END)
     .option("maxRecordsPerFile", RECORDS_PER_FILE).option("compression", "gzip").text(path))


def _inflated(data: bytes) -> Iterator[bytes]:
    """The content of a gzip file of one or more members, in pieces."""
    while data:
        member = zlib.decompressobj(wbits=31)
        while data and not member.eof:
            yield member.decompress(data, 1 << 22)
            data = member.unconsumed_tail
        data = member.unused_data


def parse_records(pieces: Iterator[bytes]) -> Iterator[tuple]:
    """Records from the bytes of an archive, each read by its length; a record cut short is an error."""
    held = bytearray()

    def fill(size: int) -> None:
        while len(held) < size:
            piece = next(pieces, None)
            if piece is None:
                raise ValueError("the archive ends within a record")
            held.extend(piece)

    def headers(text: bytes) -> dict[str, str]:
        return dict(line.split(": ", 1) for line in text.decode().split("\r\n")[1:] if ": " in line)

    while True:
        while not held and (piece := next(pieces, None)) is not None:
            held.extend(piece)
        if not held:
            return
        while (end := held.find(b"\r\n\r\n")) < 0:
            fill(len(held) + 1)
        head = headers(bytes(held[:end]))
        size = int(head["Content-Length"])
        fill(end + 4 + size + 4)
        block = bytes(held[end + 4:end + 4 + size])
        del held[:end + 4 + size + 4]
        http, _, payload = block.partition(b"\r\n\r\n")
        whole = head["WARC-Type"] == "response"
        yield (head.get("WARC-Record-ID"), head["WARC-Type"], head.get("WARC-Target-URI"), head.get("WARC-Date"),
               head.get("WARC-Refers-To"), head["WARC-Payload-Digest"].removeprefix("sha1:"),
               int(headers(http)["Content-Length"]), payload if whole else None)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives in ``path``; ``payload`` is null for revisits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in _RECORDS.split(", ")]
        kinds = [pa.string()] * 6 + [pa.int64(), pa.binary()]
        for batch in batches:
            for place in range(len(batch)):
                rows, size = [], 0
                for row in parse_records(_inflated(batch.column(0)[place].as_py())):
                    rows.append(row)
                    size += row[6]
                    if size > 1 << 23:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInArrow(run, _RECORDS)


def merge_runs(runs: Sequence[Sequence]) -> Iterator:
    """Merge sorted runs with a loser tree: each inner node keeps the loser of its match, and the winner
    only replays the matches on its way up. Equal items keep the order of their runs."""
    runs = [run for run in runs if len(run)]
    k = len(runs)
    if not k:
        return
    at, losers = [0] * k, [-1] * k

    def beats(a: int, b: int) -> bool:
        if at[a] == len(runs[a]) or at[b] == len(runs[b]):
            return at[a] < len(runs[a])
        x, y = runs[a][at[a]], runs[b][at[b]]
        return x < y or a < b and not y < x

    winner = -1
    for leaf in range(k):
        winner, node = leaf, (leaf + k) // 2
        while node and losers[node] >= 0:
            if beats(losers[node], winner):
                winner, losers[node] = losers[node], winner
            node //= 2
        if node:
            losers[node] = winner
    while at[winner] < len(runs[winner]):
        yield runs[winner][at[winner]]
        at[winner] += 1
        node = (winner + k) // 2
        while node:
            if beats(losers[node], winner):
                winner, losers[node] = losers[node], winner
            node //= 2


def url_key(url: Column) -> Column:
    """Sorting key of a URL: the host's labels from the last to the first, then the path and query."""
    rest = F.regexp_replace(F.lower(F.coalesce(url, F.lit(""))), r"^[a-z][a-z0-9+.-]*://(www\.)?|#.*$", "")
    host = F.regexp_extract(rest, r"^([^/?]*)", 1)
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), F.substr(rest, F.length(host) + 1))


def merge_index(records: DataFrame) -> DataFrame:
    """The index of ``records``, without payloads, ordered by URL key, time and record id.

    Adds ``url_key``. The order holds across the partitions of the result. Nulls count as empty texts.
    """
    names = ["url_key", "captured_at", "record_id", "record_type", "url", "refers_to", "payload_digest", "payload_bytes"]
    rows = records.withColumn("url_key", url_key(F.col("url"))).select(*names)
    schema = "url_key string, captured_at string, record_id string, record_type string, url string, refers_to string, payload_digest string, payload_bytes bigint"

    def keys(batch: pa.RecordBatch) -> list[tuple]:
        return [(*(v or "" for v in row), i) for i, row in enumerate(zip(*(batch.column(c).to_pylist() for c in range(3))))]

    def sort_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pa.array([key[3] for key in sorted(keys(batch))], pa.int64()))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if held is not None and len(held):
            own = keys(held)
            cuts = [0, *(i for i in range(1, len(own)) if own[i][:3] < own[i - 1][:3]), len(own)]
            order = [key[3] for key in merge_runs([own[a:b] for a, b in zip(cuts[:-1], cuts[1:])])]
            yield from held.take(pa.array(order, pa.int64())).combine_chunks().to_batches(max_chunksize=10_000)

    runs = rows.mapInArrow(sort_runs, schema).checkpoint()
    return runs.repartitionByRange("url_key", "captured_at", "record_id").mapInArrow(merge, schema)
