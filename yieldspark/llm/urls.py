"""Allow and block rules for URLs, as a range join of sorted keys.

A host written backwards (``com.example.www.``) turns "this host and its subdomains" into one
interval of keys. URLs and rules are sorted together, and one sweep over each sorted piece keeps a
stack of the rules whose interval is open: they nest, so closed ones are always on top.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldspark.llm.tables import read

#: (rule, verdict): a rule is a host followed by the start of a path.
SITE_RULES = [
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ADDED = ("host", "path", "rule", "verdict")


def url_host(url: Column) -> Column:
    """Host of a URL: what follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    return F.coalesce(F.translate(F.regexp_extract(_after_scheme(url), r"\A[^/?#]*", 0), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """Path of a URL: what follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"\A[^/?#]*([^?#]*)", 1), F.lit(""))


def _after_scheme(url: Column) -> Column:
    return F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + F.lit(3), F.length(url)))


def _reversed_host(host: Column) -> Column:
    return F.array_join(F.reverse(F.split(host, r"\.", -1)), ".")


@dataclass
class _OpenHost:
    """Rules of one host whose interval holds the current key."""

    prefix: str
    paths: dict[str, tuple[str, str]] = field(default_factory=dict)

    def longest(self, path: str) -> tuple[str, str] | None:
        fits = [p for p in {len(p) for p in self.paths} if path[:p] in self.paths]
        return self.paths[path[: max(fits)]] if fits else None


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    piece, stack = None, []
    for batch in batches:
        found = []
        events = zip(*(batch.column(c).to_pylist() for c in ("piece", "key", "path", "rule", "verdict")), strict=True)
        for at, key, path, rule, verdict in events:
            if at != piece:
                piece, stack = at, []
            while stack and not key.startswith(stack[-1].prefix):
                stack.pop()
            if rule is not None:
                if not stack or stack[-1].prefix != key:
                    stack.append(_OpenHost(key))
                stack[-1].paths[path] = (rule, verdict)
            else:
                fits = [x for x in (host.longest(path) for host in stack) if x]
                found.append(max(reversed(fits), key=lambda x: len(x[0]), default=(None, None)))
        urls = batch.filter(pa.compute.is_null(batch.column("rule")))
        yield pa.RecordBatch.from_arrays(
            [urls.column("row"), urls.column("host"), urls.column("path"), pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.string())],
            ["row", *ADDED],
        )


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add host, path, the longest rule that fits and its verdict to every row of pages.

    rules has ``rule`` (host, then the start of a path) and ``verdict``. A rule fits its host and all
    subdomains if the URL's path starts with the rule's path. Where no rule fits, rule is null and the
    verdict is ``default``. The same rule listed with several verdicts takes the last one by name
    (block before allow). Null rules are ignored. A null URL, or one without ``://``, has an empty host
    and path. Columns of pages named like the added ones are replaced; repeated rows are all kept.

    Sorted pieces are cut at sampled keys that end in a hash of the row, so that a single very common
    host or URL spreads over many pieces. Rules are copied to each piece that their interval touches.
    """
    spark = pages.sparkSession
    kept = [c for c in pages.columns if c.lower() not in ADDED]
    rows = pages.select(F.struct(*kept).alias("row"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    salt = F.hex(F.xxhash64("row"))
    rows = rows.withColumn("key", F.concat(_reversed_host(F.col("host")), F.lit(".\x01"), "path", F.lit("\x01"), salt))

    pieces = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    share = min(1.0, 20 * pieces / max(1, pages.count()))
    keys = sorted(r.key for r in rows.select("key").sample(share, seed=7).collect())
    cuts = [keys[i * len(keys) // pieces] for i in range(1, pieces)] if keys else []

    @F.pandas_udf("int")
    def piece_of(key: pd.Series) -> pd.Series:
        return key.map(lambda k: bisect_right(cuts, k)).astype("int32")

    host = F.regexp_extract("rule", r"\A[^/]*", 0)
    opened = (
        rules.where("rule is not null")
        .select("rule", "verdict", F.translate(host, UPPER, LOWER).alias("host"), F.regexp_extract("rule", r"\A[^/]*(.*)", 1).alias("path"))
        .withColumn("start", F.concat(_reversed_host(F.col("host")), F.lit(".")))
        .withColumn("end", F.concat(_reversed_host(F.col("host")), F.lit("/")))  # "/" follows "."
        .withColumn("first", piece_of("start"))
        .withColumn("last", piece_of("end"))
        .select(F.explode(F.sequence("first", "last")).alias("piece"), F.col("start").alias("key"), "host", "path", "rule", "verdict")
    )
    events = rows.withColumn("piece", piece_of("key")).unionByName(opened, allowMissingColumns=True)
    swept = (
        events.repartition("piece")
        .sortWithinPartitions("piece", "key", "rule", "verdict")
        .mapInArrow(_sweep, f"row {rows.schema['row'].dataType.simpleString()}, host string, path string, rule string, verdict string")
    )
    return swept.select("row.*", "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))


def judge_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every crawled page's URL judged by the site rules."""
    rules = spark.createDataFrame(SITE_RULES, "rule string, verdict string")
    pages = read(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages, rules).select("page_id", *ADDED)
