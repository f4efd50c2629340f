"""WARC archives of captured pages, and a globally ordered index of their records.

``write_archives`` stores every capture as a WARC/1.1 record.  Captures with
equal payloads of at least ``LEAST_REVISIT`` bytes share one ``response``
record; the others become ``revisit`` records that refer to it and carry no
payload.  Archives are gzip files written through Spark, so they reach any
store that Spark reaches.

``read_archives`` parses the files again and gives each file's records as a
run sorted by URL key and time.  ``merged_history`` cuts all runs at common key
bounds and merges the pieces of each key range with a loser tree, which gives
the captures of every URL in order across all archives.

Null pages have an empty payload; a null URL is written as an empty one.
"""

from __future__ import annotations

import gzip
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomflow.llm import tables
from roomflow.session import scratch_path

LEAST_REVISIT = 100
_RECORDS_PER_FILE = 5_000
_END = "\r\n\r\n"  # closes every record
_INDEX = "url_key string, captured string, page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def url_key(url: Column) -> Column:
    """Host labels from the last to the first, then port, path and query, in lower case: com,example,www)/a?b"""
    rest = F.regexp_replace(F.lower(F.coalesce(url, F.lit(""))), r"^[a-z][a-z0-9+.-]*://|#.*$", "")
    host = F.regexp_extract(rest, r"^[^/?:]*", 0)
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), F.regexp_replace(rest, r"^[^/?:]*", ""))


def write_archives(pages: DataFrame, path: str) -> None:
    """Write ``page_id``, ``url``, ``captured`` (timestamp) and ``html`` as WARC files under ``path``."""
    body = F.coalesce("html", F.lit(""))
    size, digest = F.octet_length(body).cast("long"), F.sha2(body.cast("binary"), 256)
    facts = tables.stored(pages.select("page_id", size.alias("size"), digest.alias("digest")), "payload-facts")
    first = facts.where(F.col("size") >= LEAST_REVISIT).groupBy("digest").agg(F.min("page_id").alias("original"), F.count("*").alias("n"))
    again = facts.join(first.where("n > 1"), "digest").where("page_id != original").select("page_id", "original")
    revisit = F.col("original").isNotNull()
    line = lambda name, value: F.concat(F.lit(f"\r\n{name}: "), value)
    url = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "")
    urn = lambda c: F.concat(F.lit("<urn:page:"), c.cast("string"), F.lit(">"))
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "),
        F.when(revisit, "revisit").otherwise("response"),
        line("WARC-Record-ID", urn(F.col("page_id"))),
        line("WARC-Date", F.date_format("captured", "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", url),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), digest)),
        line("WARC-Payload-Length", size.cast("string")),
        F.when(revisit, line("WARC-Refers-To", urn(F.col("original")))).otherwise(F.lit("")),
        line("Content-Length", F.when(revisit, F.lit("0")).otherwise(size.cast("string"))),
        F.lit(_END),
    )
    # The text writer ends each line with the separator, which is just how a WARC record ends.
    (
        pages.join(again, "page_id", "left")
        .select(F.concat(head, F.when(revisit, F.lit("")).otherwise(body)).alias("value"))
        .write.option("lineSep", _END)
        .option("compression", "gzip")
        .option("maxRecordsPerFile", _RECORDS_PER_FILE)
        .text(path)
    )


def _records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and payload of each record of one archive."""
    at, end = 0, _END.encode()
    while at < len(data):
        stop = data.index(end, at)
        head = dict(re.findall(r"\r\n([^:\r\n]+): ?([^\r\n]*)", data[at:stop].decode()))
        start = stop + len(end)
        at = start + int(head["Content-Length"])
        yield head, data[start:at]
        if data[at : at + len(end)] != end:
            raise ValueError(f"record {head['WARC-Record-ID']} does not end where its length says")
        at += len(end)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of all archives under ``path``, each payload checked against its digest.

    ``run`` names the archive; its records come sorted by URL key and time.
    """
    tables.share(spark, None)
    schema = f"run string, url string, {_INDEX.replace('url_key string, ', '')}"
    number = lambda urn: int(re.search(r"-?\d+", urn)[0]) if urn else None

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for run, content in zip(b["path"].to_pylist(), b["content"]):
                rows = []
                for head, body in _records(gzip.decompress(content.as_py())):
                    digest = head["WARC-Payload-Digest"].removeprefix("sha256:")
                    if head["WARC-Type"] == "response" and hashlib.sha256(body).hexdigest() != digest:
                        raise ValueError(f"payload of {head['WARC-Record-ID']} in {run} is damaged")
                    ids = number(head["WARC-Record-ID"]), number(head.get("WARC-Refers-To"))
                    rows.append((run, head["WARC-Target-URI"], head["WARC-Date"], ids[0], int(head["WARC-Payload-Length"]), digest, head["WARC-Type"], ids[1]))
                names = ["run", "url", "captured", "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
                kinds = [pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)] if rows else [pa.array([], k) for k in kinds], names=names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("path", "content")
    return files.mapInArrow(parse, schema).withColumn("url_key", url_key(F.col("url"))).drop("url")


class LoserTree:
    """Merges sorted runs: each step replays one path of the tree, log2(k) comparisons for k runs."""

    def __init__(self, runs: list[Iterator[tuple]]) -> None:
        self.runs = runs
        self.heads = [next(r, None) for r in runs]
        self.losers = [-1] * len(runs)
        for i in range(len(runs)):
            self._replay(i)

    def _before(self, a: int, b: int) -> bool:
        if a == -1 or b == -1:  # an empty place wins while the tree is being filled
            return a == -1
        if self.heads[a] is None or self.heads[b] is None:
            return self.heads[b] is None and self.heads[a] is not None
        return self.heads[a] < self.heads[b]

    def _replay(self, winner: int) -> None:
        node = (winner + len(self.runs)) // 2
        while node > 0:
            if self._before(self.losers[node], winner):
                winner, self.losers[node] = self.losers[node], winner
            node //= 2
        self.losers[0] = winner

    def __iter__(self) -> Iterator[tuple]:
        while self.runs and self.heads[self.losers[0]] is not None:
            winner = self.losers[0]
            yield self.heads[winner]
            self.heads[winner] = next(self.runs[winner], None)
            self._replay(winner)


def merged_history(runs: DataFrame) -> DataFrame:
    """All index rows in order of URL key, time and page, one sorted range per partition.

    The bounds also split the captures of a single URL, so a URL with a large
    part of all captures spreads over several ranges.
    """
    order = ["url_key", "captured", "page_id"]
    columns = [c.split()[0] for c in _INDEX.split(", ")]
    pieces = runs.repartitionByRange(*order).sortWithinPartitions("run", *order).select("run", *columns)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held).combine_chunks()
        names = table["run"].to_pylist()
        starts = [i for i in range(len(names)) if i == 0 or names[i] != names[i - 1]]
        keys = [table[c].to_pylist() for c in order]

        def run(a: int, b: int) -> Iterator[tuple]:
            return ((keys[0][i], keys[1][i], keys[2][i], i) for i in range(a, b))

        tree = LoserTree([run(a, b) for a, b in zip(starts, [*starts[1:], len(names)])])
        yield from table.select(columns).take(pa.array([row[-1] for row in tree], pa.int64())).to_batches(max_chunksize=10_000)

    return pieces.mapInArrow(merge, _INDEX)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages as WARC files, read them back and list their records in URL order.

    The pages have no capture time; their ids, which rise through the crawl, stand in as seconds.
    """
    pages = tables.read(spark, root, "pages").select("page_id", "url", "html", F.timestamp_seconds("page_id").alias("captured"))
    path = scratch_path(spark, "archives")
    write_archives(pages, path)
    return merged_history(tables.stored(read_archives(spark, path), "archive-runs")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured"
    )
