"""Judging urls by the longest rule on host and path that fits.

Host labels are reversed (``www.example.com`` becomes ``com.example.www.``), so
that a domain and all its subdomains are one interval of the sorted keys. Rules
and urls are sorted together in ranges of that key and the path; a sweep over each range
keeps a stack of the rules whose intervals are still open.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def reversed_host(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Give each url of one sorted range the longest rule that fits.

    The stack has one entry for each open domain: its key and its rules by
    path. Only rules of domains that enclose the current key are held.
    """
    part, stack = None, []
    for batch in batches:
        rules, verdicts = [], []
        for p, key, path, is_url, rule, verdict in zip(
            batch._part, batch._key, batch._path, batch._is_url, batch._rule, batch._verdict
        ):
            if p != part:
                part, stack = p, []
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if not is_url:
                if not stack or stack[-1][0] != key:
                    stack.append((key, {}, set()))
                stack[-1][1].setdefault(path, (rule, verdict))
                stack[-1][2].add(len(path))
                continue
            best = (-1, -1, None, None)
            for domain, by_path, lengths in stack:
                for n in lengths:
                    if n <= len(path) and (hit := by_path.get(path[:n])):
                        best = max(best, (len(domain) + n, len(domain), *hit), key=lambda x: x[:2])
            rules.append(best[2])
            verdicts.append(best[3])
        urls = batch[batch._is_url]
        yield pd.DataFrame({"host": urls._host, "path": urls._path, "rule": rules, "verdict": verdicts})


def judge_urls(
    pages: DataFrame, rules: DataFrame, url: str = "url", otherwise: str = "allow", ranges: int = 64
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to ``pages``.

    ``rules`` has string columns host, path and verdict. A rule fits its host
    and every subdomain if the url's path starts with the rule's path. The
    longest host and path together win, on a tie the longer host, and of equal
    rules the first in the order of their verdicts. A url that no rule fits
    gets a null ``rule`` and the verdict ``otherwise``; so does a null url or
    one without ``://``, whose host and path are empty. Each distinct host and
    path is judged once, so a hot host costs no more than its distinct paths.

    ``ranges`` is the number of key ranges that are swept at the same time.
    Columns of ``pages`` named like the added ones are replaced.
    """
    pages = pages.withColumns({"_host": url_host(pages[url]), "_urlpath": url_path(pages[url])})
    urls = pages.groupBy("_host", "_urlpath").agg(F.lit(True).alias("_is_url"))
    urls = urls.withColumn("_key", reversed_host(F.col("_host")))
    bounds = _range_bounds(urls, ranges)

    def part(key: Column, path: Column) -> Column:
        return F.size(F.filter(bounds, lambda b: (b.key < key) | ((b.key == key) & (b.path <= path))))

    # A rule fits urls of its own host from its path on, and any path of the subdomains, which follow.
    first = part(F.col("_key"), F.col("path"))
    last = part(F.concat("_key", F.lit("\U0010ffff")), F.lit(""))
    sides = urls.select(
        part(F.col("_key"), F.col("_urlpath")).alias("_part"), "_key", "_is_url", F.col("_urlpath").alias("_path"), "_host",
        F.lit(None).cast("string").alias("_rule"), F.lit(None).cast("string").alias("_verdict"),
    ).unionByName(
        rules.where("host IS NOT NULL AND path IS NOT NULL AND verdict IS NOT NULL")
        .withColumn("_key", reversed_host(F.translate("host", UPPER, LOWER)))
        .select(
            F.explode(F.sequence(first, last)).alias("_part"), "_key",
            F.lit(False).alias("_is_url"), F.col("path").alias("_path"), F.lit("").alias("_host"),
            F.concat("host", "path").alias("_rule"), F.col("verdict").alias("_verdict"),
        )
    )
    judged = (
        sides.repartition("_part")
        .sortWithinPartitions("_part", "_key", "_is_url", "_path", "_verdict")
        .mapInPandas(_sweep, "host string, path string, rule string, verdict string")
    )
    judged = judged.withColumn("verdict", F.coalesce("verdict", F.lit(otherwise)))
    added = [c for c in judged.columns if c in pages.columns]
    joined = pages.withColumnsRenamed({c: f"_old_{c}" for c in added}).join(
        judged, (F.col("_host") == judged.host) & (F.col("_urlpath") == judged.path)
    )
    return joined.drop("_host", "_urlpath", *(f"_old_{c}" for c in added))


def _range_bounds(urls: DataFrame, ranges: int) -> Column:
    """Keys and paths that cut the sorted urls into ranges, read off a bounded sample of 20 urls a range.

    They only spread the work, also that of one host with very many paths; any
    bounds give the same verdicts.
    """
    sample = urls.select("_key", "_urlpath").orderBy(F.xxhash64("_key", "_urlpath")).limit(20 * ranges).collect()
    cuts = sorted(set(sorted(map(tuple, sample))[20::20]))
    return F.array(*(F.struct(F.lit(k), F.lit(p)) for k, p in cuts)).cast("array<struct<key: string, path: string>>")
