"""Judge web addresses by a list of allowed and blocked ones.

A listed address stands for its host with all subdomains and for every path
that begins with its path. The list is summed up in a blocked Bloom filter: a
table of short bit sets of which each address reads just one. Only addresses
that pass it go on to the exact join with the list.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslean.operators.common import broadcast_if_small, materialize

#: 64-bit words of a block, listed entries for each block, and the bits that each entry sets in it.
WORDS, BLOCK_ENTRIES, BITS = 4, 16, 6
#: A filter of up to this many blocks (32 bytes each) is broadcast.
BROADCAST_BLOCKS = 500_000


def with_address(urls: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (A-Z in lower case) and ``path`` of each address; without ``://`` both are empty."""
    start = F.locate("://", F.col(url))
    rest = F.when(start > 0, F.col(url).substr(start + 3, F.length(url)))
    return urls.withColumns({"host": F.coalesce(F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase), F.lit("")),
                             "path": F.coalesce(F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), F.lit(""))})


def _masks(key: Column) -> list[Column]:
    """The bits that an entry sets in each of its block's words."""
    code = F.xxhash64(key, F.lit("bits"))
    places = [F.shiftrightunsigned(code, 8 * k).bitwiseAND(F.lit(64 * WORDS - 1)).cast("int") for k in range(BITS)]
    masks = []
    for word in range(WORDS):
        mask = F.lit(0).cast("bigint")
        for place in places:
            bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), place.bitwiseAND(F.lit(63)))
            mask = mask.bitwiseOR(F.when(F.shiftright(place, 6) == word, bit).otherwise(F.lit(0).cast("bigint")))
        masks.append(mask)
    return masks


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks))


def bloom_filter(keys: DataFrame, blocks: int) -> DataFrame:
    """The blocked Bloom filter of column ``key``: one row per block that has entries, with its words."""
    words = [f"word{k}" for k in range(WORDS)]
    return (keys.select(_block(F.col("key"), blocks).alias("block"), *(m.alias(w) for w, m in zip(words, _masks(F.col("key")))))
            .groupBy("block").agg(*(F.bit_or(w).alias(w) for w in words)))


def _passed(keys: DataFrame, bloom: DataFrame, blocks: int) -> DataFrame:
    """The rows whose ``key`` may be in the filter: all that are, and a few others."""
    inside = [F.col(f"word{k}").bitwiseAND(mask) == mask for k, mask in enumerate(_masks(F.col("key")))]
    return (keys.withColumn("block", _block(F.col("key"), blocks)).join(broadcast_if_small(bloom, BROADCAST_BLOCKS), "block")
            .where(reduce(Column.__and__, inside)).select(*keys.columns))


def _count(text: Column, sign: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(sign), F.lit("")))


def judged_urls(urls: DataFrame, listed: DataFrame, url: str = "url", unlisted: str = "allow", keep: list[str] | None = None) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    ``listed`` has the columns ``host``, ``path`` and ``verdict``. An entry
    fits an address when its host is the address's host or a parent domain of
    it and the address's path begins with its path. The longest fitting entry
    decides: ``rule`` is its host and path, ``verdict`` its verdict. Of
    equally long ones the longer host counts, then the verdict that comes last
    in the alphabet. Addresses that no entry fits get a null ``rule`` and the
    verdict ``unlisted``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``,
    the path from there to the next ``?`` or ``#``. Null addresses and those
    without ``://`` have an empty host and path. Entries with a null host or
    path fit nothing; A-Z in a listed host count as a-z. Repeated rows are
    judged alike. ``keep`` names the columns to return besides (all if not
    given); columns of ``urls`` with the names of the added ones are replaced.
    """
    # An entry is filed under its host and its path up to the last slash, which an address can look up.
    folder = F.regexp_extract("path", "(?s)^.*/", 0)
    entries = materialize(listed.where("host is not null and path is not null")
                          .select(F.translate("host", string.ascii_uppercase, string.ascii_lowercase).alias("host"), "path", "verdict")
                          .select(F.concat("host", folder).alias("key"), F.length("host").alias("host_length"), F.concat("host", "path").alias("rule"),
                                  F.col("path").alias("begin"), F.col("verdict"), folder.alias("folder"), (_count(F.col("host"), ".") + 1).alias("labels")))
    size = entries.agg(F.count("*"), F.max("labels"), F.max(F.length("folder"))).first()
    blocks = size[0] // BLOCK_ENTRIES + 1
    added = ["host", "path", "rule", "verdict"]
    keep = [c for c in (urls.columns if keep is None else keep) if c not in added]
    found = with_address(urls.select(*keep, F.col(url).alias("_url")), "_url").drop("_url")

    near = F.substring("path", 1, size[2] or 0)  # no listed folder is longer
    keys = (found.select("host", "path").distinct()
            .withColumn("parents", F.sequence(F.lit(1), F.least(_count(F.col("host"), ".") + 1, F.lit(size[1] or 1))))
            .withColumn("folders", F.sequence(F.lit(0), _count(near, "/")))
            .withColumn("parent", F.explode("parents")).withColumn("depth", F.explode("folders"))
            .select("host", "path", F.concat(F.call_function("substring_index", "host", F.lit("."), -F.col("parent")),
                                             F.when(F.col("depth") > 0, F.concat(F.call_function("substring_index", near, F.lit("/"), "depth"), F.lit("/"))).otherwise("")).alias("key")))
    hits = (_passed(keys, materialize(bloom_filter(entries, blocks)), blocks)
            .join(broadcast_if_small(entries, rows=size[0], row_bytes=500), "key").where(F.startswith("path", "begin"))
            .groupBy("host", "path").agg(F.max(F.struct(F.length("rule").alias("length"), "host_length", "verdict", "rule")).alias("best")))
    return (found.join(hits, ["host", "path"], "left")
            .select(*keep, "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(unlisted)).alias("verdict")))
