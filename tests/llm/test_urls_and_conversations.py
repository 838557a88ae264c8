"""Url rules and conversation repair against brute force. All urls and chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from wardstats.llm import conversation_repair, url_filter

LINES = ["block net/", "allow example.net/en/", "block example.com/de/", "allow org/fr/", "block a.org/", "allow net", "allow x.example.net/", "block example.net/en/a"]


def _split(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    return (re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")


def _best(host, path):
    fits = []
    for line in LINES:
        verdict, place = line.split()
        h, slash, p = place.partition("/")
        if (host == h or host.endswith("." + h)) and path.startswith(slash + p):
            fits.append((len(place), len(h), verdict == "block", place, verdict))
    return max(fits)[3:] if fits else (None, "allow")


def test_urls_meet_the_longest_rule(spark, monkeypatch):
    draw = random.Random(4)
    hosts = ["net", "example.net", "x.example.net", "EXAMPLE.net", "example-a.net", "a.example.com", "org", "a.org", "b.a.org", "xnet", "example.net.", "été.org", ""]
    paths = ["", "/", "/en/", "/en/a/b", "/EN/", "/de/1?x=/fr/", "/fr/#top", "?a=/en/", "#/"]
    urls = [f"http://{draw.choice(hosts)}{draw.choice(paths)}" for _ in range(400)] + ["https://x.example.net/en/1"] * 300
    urls += [None, "", "no url", "a://b://c/d", "http://net/\n/en"]
    table = spark.createDataFrame([(i, u, "x", 1) for i, u in enumerate(urls)] + [(None, urls[0], None, None)], "page_id long, url string, host string, part int").repartition(3)
    expected = [(i, *_split(u), *_best(*_split(u))) for i, u in [*enumerate(urls), (None, urls[0])]]
    rules = url_filter.rule_table(spark, LINES)
    for sample in (20_000, 7):
        monkeypatch.setattr(url_filter, "SAMPLE", sample)
        assert sorted(map(repr, map(tuple, url_filter.judge(table, rules).collect()))) == sorted(map(repr, expected))
    assert url_filter.judge(table.limit(0), rules).count() == 0
    assert {r["verdict"] for r in url_filter.judge(table, rules.limit(0), default="block").collect()} == {"block"}


def _cheapest(rows):
    """The cheapest edits and the rows they give, by trying all of them."""
    seen, faults = set(), []
    for _, role, text in rows:
        bare = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "" if bare[-1] in ".!?" else "truncated")
        seen.add((role, text))
    results = []
    inserts = [(), ("user",), ("assistant",), ("user", "assistant"), ("assistant", "user")]

    def go(i, cost, letters, out):
        if "".join(r[0] for r, _ in out) and not re.fullmatch("s?(ua)*u?", "".join(r[0] for r, _ in out)):
            return
        for more in inserts:
            o, c, s = out + [(r, "") for r in more], cost + 3 * len(more), letters + "I" * len(more)
            if i == len(rows):
                if re.fullmatch("(s?(ua)+)?", "".join(r[0] for r, _ in o)):
                    results.append((c, s, o))
                continue
            _, role, text = rows[i]
            go(i + 1, c + 4, s + "D", o)
            if faults[i] in ("", "truncated"):
                late = 3 * (faults[i] == "truncated")
                if role[0] in "sua":
                    go(i + 1, c + late, s + "K", o + [(role, text)])
                for other in ("user", "assistant"):
                    go(i + 1, c + late + 3, s + "R", o + [(other, text)])

    go(0, 0, "", [])
    cost, letters, out = min(results)
    return faults, cost, letters, out


def test_conversations_are_mended_at_least_cost(spark):
    draw = random.Random(6)
    texts = ["Hello.", "Why?", "cut off", "cut \n", " ", "", None, "Yes! "]
    table, expected = [], []
    for conversation in [*range(90), None]:
        rows = [(draw.choice([None, 0, 1, 2, 4]), draw.choice(["system", "user", "user", "assistant", "assistant", "tool", None]), draw.choice(texts)) for _ in range(draw.randint(1, 4))]
        table += [(conversation, *r, "x") for r in rows]
        rows = sorted(((t, r or " ", " " if x is None else x) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
        faults, cost, letters, out = _cheapest(rows)
        turns = {t for t, _, _ in rows if t is not None}
        gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
        illegal = sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in itertools.pairwise(rows))
        digest = hashlib.sha256("\n".join(f"{r}:{x}" for r, x in out).encode()).hexdigest()
        expected.append((conversation, gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, letters, digest))
    docs = spark.createDataFrame(table, "conv_id long, turn long, role string, text string, fault string").repartition(3)
    more = spark.createDataFrame([(1000,), (0,), (1000,)], "conv_id long").union(docs.select("conv_id"))
    empty = (1000, 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    found = conversation_repair.audit(docs, more).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, [*expected, empty]))
    assert conversation_repair.audit(docs).count() == 91
    assert conversation_repair.audit(docs.limit(0)).count() == conversation_repair.repair(docs.limit(0)).count() == 0


def test_mended_rows_follow_the_pattern(spark):
    rows = [(1, 0, "user", "Hi."), (1, 1, "user", "Hi."), (1, 2, "user", "And?"), (2, 0, "assistant", "Well.")]
    found = conversation_repair.repair(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert sorted(map(tuple, found.collect())) == [
        (1, 0, 0, "user", "Hi.", "K"),
        (1, 1, 2, "assistant", "And?", "R"),
        (2, 0, None, "user", "", "I"),
        (2, 1, 0, "assistant", "Well.", "K"),
    ]


def test_long_conversation_streams_through(spark):
    rows = spark.range(60_000).selectExpr("7L as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat('line ', id, '.') as text")
    found = conversation_repair.audit(rows.where("turn != 501")).first()
    assert (found["gaps"], found["illegal"], found["cost"], len(found["audit"])) == (1, 1, 3, 60_000)
