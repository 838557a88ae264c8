"""Judging urls by rules on hosts and paths, by a sort-merge range join.

A rule names a host and the beginning of a path. It fits urls on that host and all
its subdomains whose path begins so; of several, the longest wins.

With its labels reversed (``net.example.www.``), a host begins with the reversed form
of each of its parent domains, so the hosts that a rule covers are an interval in
sorted order, and two intervals are either apart or nested. Urls and rules are sorted
together and swept once: a stack holds the rules whose intervals are open, and a url
looks for its path among them.

Urls are dealt to tasks by ranges of their keys, host and path. The ends of the
ranges come from a sample of about ``SAMPLE`` keys, which decides on nothing else. A
rule goes to all ranges that its interval meets. A key that fills several ranges by
itself, such as one url given again and again, is dealt to all of them. So neither a
frequent host nor a frequent url meets in one task.

Defined results for odd input: a url that is null or has no ``://`` has an empty host
and path, and no rule. Repeated rows are judged each. Other columns are left out. An
empty table gives an empty result.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterable
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstats.llm.batches import batches_of
from wardstats.llm.texts import LOWER, UPPER

SAMPLE = 20_000


class Rule(NamedTuple):
    """``verdict`` (allow or block) for a host with its subdomains and a beginning of the path."""

    verdict: str
    host: str
    path: str

    @property
    def weight(self) -> tuple:
        """Of rules that fit the same url the longest wins, then the one with the longest host, then block."""
        return len(self.host) + len(self.path), len(self.host), self.verdict == "block"


def rule_table(spark: SparkSession, lines: Iterable[str]) -> DataFrame:
    """Rules from lines such as ``block example.com/de/``."""
    rules = []
    for line in lines:
        verdict, place = line.split(None, 1)
        if verdict not in ("allow", "block"):
            raise ValueError(f"a rule begins with 'allow' or 'block', not {verdict!r}")
        host, slash, path = place.strip().partition("/")
        rules.append(Rule(verdict, host.translate(str.maketrans(UPPER.decode(), LOWER.decode())), slash + path))
    return spark.createDataFrame(rules, "verdict string, host string, path string")


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a url; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3))
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER.decode(), LOWER.decode())
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """The host's labels from the last to the first, each with a dot after it."""
    return F.concat(F.array_join(F.reverse(F.split(host, "[.]")), "."), F.lit("."))


class Sweep:
    """Goes through rules and urls in order of their host keys, rules first where they are equal."""

    def __init__(self):
        self.open: list[tuple[str, dict[str, Rule], set[int]]] = []

    def _close(self, key: str) -> None:
        while self.open and not key.startswith(self.open[-1][0]):
            self.open.pop()

    def add(self, key: str, rule: Rule) -> None:
        """Opens the interval of a rule."""
        self._close(key)
        if not self.open or self.open[-1][0] != key:
            self.open.append((key, {}, set()))
        _, paths, lengths = self.open[-1]
        paths[rule.path] = max(rule, paths.get(rule.path, rule), key=lambda r: r.weight)
        lengths.add(len(rule.path))

    def best(self, key: str, path: str) -> Rule | None:
        """The rule that fits a url best."""
        self._close(key)
        fits = (paths.get(path[:n]) for _, paths, lengths in self.open for n in lengths if n <= len(path))
        return max((r for r in fits if r), key=lambda r: r.weight, default=None)


def _ends(urls: DataFrame) -> list[tuple[str, str]]:
    """Where the ranges of keys end, as many as there are shuffle partitions, less one."""
    count, parts = urls.count(), int(urls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    drawn = urls.select("key", "path").sample(min(1.0, SAMPLE / max(1, count)), seed=1).collect()  # about SAMPLE keys
    keys = sorted(map(tuple, drawn))
    return [keys[i * len(keys) // parts] for i in range(1, parts)] if keys else []


def judge(pages: DataFrame, rules: DataFrame, default: str = "allow", id: str = "page_id", url: str = "url") -> DataFrame:
    """One row per url: id, host, path, rule (its host and path, or null) and verdict (``default`` without a rule).

    ``rules`` has the columns verdict, host and path, as ``rule_table`` gives them.
    """
    host, path = split_url(pages[url])
    urls = pages.select(pages[id].alias("id"), host.alias("host"), path.alias("path")).withColumn("key", host_key(F.col("host")))
    ends = _ends(urls)

    def deal(batches):
        for batch in batches:
            parts = []
            for i, key in enumerate(zip(batch.column("key").to_pylist(), batch.column("path").to_pylist())):
                low, high = bisect.bisect_left(ends, key), bisect.bisect_right(ends, key)
                parts.append(low + i % (high - low + 1))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(parts, pa.int32())], [*batch.schema.names, "part"])

    def spread(batches):
        for batch in batches:
            parts = []
            for key in batch.column("key").to_pylist():
                beyond = key[:-1] + "/"  # in code-point order '/' comes right after '.'
                parts.append(range(bisect.bisect_left(ends, (key, "")), bisect.bisect_left(ends, (beyond, "")) + 1))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(map(list, parts), pa.list_(pa.int32()))], [*batch.schema.names, "parts"])

    def judged(batches):
        part, sweep = None, Sweep()
        for batch in batches:
            for r in batch.to_pylist():
                if r["part"] != part:
                    part, sweep = r["part"], Sweep()
                if r["verdict"]:
                    sweep.add(r["key"], Rule(r["verdict"], r["host"], r["path"]))
                    continue
                rule = sweep.best(r["key"], r["path"])
                yield r["id"], r["host"], r["path"], rule and rule.host + rule.path, rule.verdict if rule else default

    kind = dict(urls.dtypes)["id"]
    columns = dict.fromkeys(["host", "path", "rule", "verdict"], pa.string())

    def run(batches):
        for first in batches:
            yield from batches_of(judged(chain([first], batches)), {"id": first.schema.field("id").type, **columns})

    dealt = urls.mapInArrow(deal, f"id {kind}, host string, path string, key string, part int")
    opened = rules.select("verdict", "host", "path", host_key(F.col("host")).alias("key"))
    opened = opened.mapInArrow(spread, "verdict string, host string, path string, key string, parts array<int>")
    opened = opened.select("verdict", "host", "path", "key", F.explode("parts").alias("part"))
    both = dealt.unionByName(opened, allowMissingColumns=True)
    ordered = both.repartitionById(len(ends) + 1, F.col("part")).sortWithinPartitions("part", "key", F.asc_nulls_last("verdict"))
    return ordered.mapInArrow(run, f"id {kind}, host string, path string, rule string, verdict string")
