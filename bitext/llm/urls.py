"""URL filters: long lists of allowed and blocked hosts and paths.

The list is a sorted array of 64-bit digests in a file that every task maps
into memory, so its size does not add to the tasks' memory and all tasks of a
machine share one copy. URLs are looked up in batches by binary search, and a
hit counts only if the full string stored beside the digest is the same. Only
parts as long as those of a rule are looked up, so long URLs take no more
memory than short ones.
"""

from __future__ import annotations

import mmap
import os
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
AFTER_SCHEME = r"(?s)^.*?://(.*)$"
_folders: list[tempfile.TemporaryDirectory] = []


def write_index(rules: Iterable[tuple[str, str]], path: str) -> None:
    """Write rules (verdict, "host/path prefix") to a new file.

    Layout: the number of rules and that of their shapes, the sorted digests,
    where each one's string ends, the shapes, the verdicts, and the strings. A
    shape is the lengths of host and path; the longest come first, then those
    with the longest host. Of equal strings the last rule counts.
    """
    last = {key: verdict for verdict, key in rules}
    if bad := [key for key, verdict in last.items() if verdict not in (ALLOW, BLOCK) or key.find("/") < 1]:
        raise ValueError(f"rules are 'allow' or 'block' with a host, a slash and a path prefix: {bad[:3]}")
    keys = sorted(last, key=lambda key: (xxhash.xxh64_intdigest(key), key))
    raw = [key.encode() for key in keys]
    shapes = sorted({(len(key), key.index("/")) for key in keys}, reverse=True)
    with open(path, "xb") as file:
        np.array([len(keys), len(shapes)], "<u8").tofile(file)
        np.array([xxhash.xxh64_intdigest(key) for key in raw], "<u8").tofile(file)
        np.cumsum([len(key) for key in raw], dtype="<u8").tofile(file)
        np.array([(host, size - host - 1) for size, host in shapes], "<u8").tofile(file)
        np.array([last[key] == BLOCK for key in keys], np.uint8).tofile(file)
        file.write(b"".join(raw))


class UrlIndex:
    """A rule file, mapped into memory."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.data = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        n, n_shapes = map(int, np.frombuffer(self.data, "<u8", 2))
        self.digests = np.frombuffer(self.data, "<u8", n, 16)
        self.ends = np.frombuffer(self.data, "<u8", n, 16 + 8 * n)
        self.shapes = np.frombuffer(self.data, "<u8", 2 * n_shapes, 16 + 16 * n).reshape(-1, 2).tolist()
        verdicts = 16 * (1 + n + n_shapes)
        self.blocked = np.frombuffer(self.data, np.uint8, n, verdicts)
        self.strings = verdicts + n

    def key(self, i: int) -> str:
        start = int(self.ends[i - 1]) if i else 0
        return self.data[self.strings + start:self.strings + int(self.ends[i])].decode()

    def find(self, keys: list[str]) -> dict[int, int]:
        """The number of the rule of each key that is one."""
        found = {}
        digests = np.fromiter(map(xxhash.xxh64_intdigest, keys), np.uint64, len(keys))
        first, last = (np.searchsorted(self.digests, digests, side) for side in ("left", "right"))
        for i in np.flatnonzero(first < last).tolist():
            for j in range(int(first[i]), int(last[i])):
                if self.key(j) == keys[i]:
                    found[i] = j
        return found

    def judge(self, hosts: Iterable[str], paths: Iterable[str]) -> list[tuple[str | None, str]]:
        """The longest rule that fits each URL, and its verdict; without one, None and "allow"."""
        urls = list(zip(hosts, paths))
        judged: list[tuple[str | None, str]] = [(None, ALLOW)] * len(urls)
        # Every rule's path starts with a slash.
        waiting = [i for i, (host, path) in enumerate(urls) if host and path]
        for host_size, path_size in self.shapes:
            fit = [i for i in waiting if len(urls[i][1]) > path_size
                   and (len(urls[i][0]) == host_size or urls[i][0][-host_size - 1:-host_size] == ".")]
            rules = self.find([urls[i][0][-host_size:] + urls[i][1][:path_size + 1] for i in fit])
            if rules:
                for k, rule in rules.items():
                    judged[fit[k]] = self.key(rule), BLOCK if self.blocked[rule] else ALLOW
                settled = {fit[k] for k in rules}
                waiting = [i for i in waiting if i not in settled]
        return judged


@lru_cache(maxsize=4)
def _shipped(name: str) -> UrlIndex:
    return UrlIndex(SparkFiles.get(name))


def ship_index(spark: SparkSession, rules: Iterable[tuple[str, str]]) -> str:
    """Write the rules to a file and send it to every executor, also to later ones; returns its name there.
    The file is removed when Python ends."""
    name = f"url-rules-{uuid.uuid4().hex}"
    _folders.append(tempfile.TemporaryDirectory())
    path = os.path.join(_folders[-1].name, name)
    write_index(rules, path)
    spark.sparkContext.addFile(path)
    return name


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """One row per page: page_id, host, path, the rule that decides and the verdict.

    The host follows the first "://" and ends at "/", "?" or "#"; A-Z are
    lower-cased. The path goes on to "?" or "#". A null URL, or one without
    "://", has an empty host and path. A rule "host/start" fits the host and
    its subdomains where the path starts with "/start"; the longest one wins.
    What no rule fits is on no list, and allowed: its rule is null.

    Repeated rows stay. Other columns are ignored; an empty table gives an empty result.
    """
    name = ship_index(pages.sparkSession, rules)
    rest = F.regexp_extract(F.coalesce(F.col(url_col).cast("string"), F.lit("")), AFTER_SCHEME, 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), upper, upper.lower())
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)

    @F.pandas_udf("rule string, verdict string")
    def judge(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for hosts, paths in parts:
            yield pd.DataFrame(_shipped(name).judge(hosts, paths), columns=["rule", "verdict"], dtype=object)

    return (pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))
            .withColumn("judged", judge("host", "path"))
            .select("page_id", "host", "path", "judged.rule", "judged.verdict"))
