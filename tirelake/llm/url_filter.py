"""Judge URLs by lists of hosts and folders.

A listed URL is a host and a path. It fits its host and all subdomains, below its path,
and the longest one that fits decides. Each URL has few keys that could be listed: its
host and parent domains, each with the folders of its path. A blocked Bloom filter of the
listed keys dismisses nearly all others; an exact join removes its false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One 64-bit word for each block: at most 65,536 rows, about one megabyte, to broadcast.
BLOCKS = 1 << 16
_BITS_PER_KEY = 5

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_AFTER_SCHEME = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to the path, in lower case; empty without a scheme."""
    return F.coalesce(F.translate(F.regexp_extract(url, _AFTER_SCHEME, 1), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """The path without query and fragment; empty without a scheme."""
    return F.coalesce(F.regexp_extract(url, _AFTER_SCHEME, 2), F.lit(""))


def _block(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BLOCKS)).cast("int")


def _bits(key: Column) -> Column:
    """The bits that a key sets in its block, from six bits of a second hash each."""
    second = F.xxhash64(key, F.lit(1))
    bits = F.lit(0).cast("long")
    for k in range(_BITS_PER_KEY):
        place = F.shiftrightunsigned(second, 6 * k).bitwiseAND(F.lit(63)).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return bits


def bloom_filter(keys: DataFrame) -> DataFrame:
    """The filled blocks of a filter over ``key``: ``block, held``, at most ``BLOCKS`` rows."""
    return keys.groupBy(_block(F.col("key")).alias("block")).agg(F.bit_or(_bits(F.col("key"))).alias("held"))


def candidate_keys(host: Column, path: Column, most_labels: int, most_folders: int) -> Column:
    """Every key that could be listed for a URL: parent domains times folders and the whole path.

    No listed host has more than ``most_labels`` labels, and no listed path more than
    ``most_folders`` slashes, so a long URL has few keys.
    """
    labels = F.split(host, r"\.")
    labels = F.slice(labels, F.greatest(F.size(labels) - most_labels, F.lit(0)) + 1, F.lit(most_labels))
    hosts = F.transform(labels, lambda _, at: F.array_join(F.slice(labels, at + 1, F.size(labels)), "."))
    parts = F.split(path, "/", most_folders + 1)
    folders = F.transform(parts, lambda _, at: F.concat(F.array_join(F.slice(parts, 1, at + 1), "/"), F.lit("/")))
    paths = F.array_distinct(F.concat(F.slice(folders, 1, F.size(parts) - 1), F.array(F.lit(""), path)))
    return F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.concat(h, p))))


def judge_urls(pages: DataFrame, rules: DataFrame, unlisted: str = "allow") -> DataFrame:
    """One row per page: ``page_id, host, path, rule, verdict``.

    ``rules`` holds ``host, path, verdict``. A path that ends in a slash fits all below it, an
    empty one the whole host, and any other only itself. The longest rule wins, at equal length that of the longer host;
    of contradicting copies of a rule the alphabetically last verdict. A URL that no rule
    fits, a null one or one without a scheme has no rule and gets the verdict ``unlisted``.
    """
    judged = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    rules = rules.dropna()
    labels, folders = rules.agg(F.max(F.size(F.split("host", r"\."))), F.max(F.size(F.split("path", "/")) - 1)).first()
    listed = (rules.select(F.concat("host", "path").alias("key"), F.length("host").alias("host_length"), "verdict")
              .groupBy("key").agg(F.max("verdict").alias("verdict"), F.max("host_length").alias("host_length")))
    keys = (judged.select("host", "path").distinct()
            .select("host", "path", F.explode(candidate_keys(F.col("host"), F.col("path"), labels or 1, folders or 0)).alias("key")))
    possible = (keys.withColumn("block", _block(F.col("key"))).join(F.broadcast(bloom_filter(listed)), "block")
                .filter(F.col("held").bitwiseAND(_bits(F.col("key"))) == _bits(F.col("key"))).drop("block", "held"))
    found = (possible.join(listed, "key").groupBy("host", "path")
             .agg(F.max(F.struct(F.length("key"), "host_length", F.col("key").alias("rule"), "verdict")).alias("best")))
    return (judged.join(found, ["host", "path"], "left")
            .select("page_id", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(unlisted)).alias("verdict")))
