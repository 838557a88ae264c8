"""Finding what is wrong with conversations and mending them with the cheapest edits.

A sound conversation is empty, or an optional system row followed by pairs of a
user row and an assistant row. Each row may be kept (K), given the role user or
assistant (R), or deleted (D), and rows without text may be inserted (I). Blank
and repeated rows must go. Of all cheapest edits, those whose letters come first
in ASCII order are taken.

The choices form a lattice: a node is a place between two rows together with the
last role so far, and an arc is an edit with its cost. The cheapest way is found by
the auction algorithm for shortest paths. Every node has a price, which never
exceeds the cost of going on to the end. A path grows along the arc whose cost and
next price are least; while the price of its last node is lower than that, the
price is raised and the path gives that node up. Rows are taken from the last one to
the first, so each auction ends at prices that have converged. Then an arc is on a
cheapest way exactly if it is tight: its cost is the difference of its two prices.
Following the tight arc with the first letter gives the edits.

Both passes read a conversation as a stream in order of turns, so a task holds the
prices of one place, never a conversation. All rows of a conversation pass through
one task, as the digest of the result needs them in order.

Defined results for odd input: turns sort with nulls first, equal turns by role and
text. Null roles and texts count as one space. Repeated rows count as duplicates.
Rows with a null conversation id form one conversation. Other columns are left out.
An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardstats.llm.batches import batches_of

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: Places in the pattern of roles: nothing yet, after a system row, after a user row, after an assistant row.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: The role that may come next at each place, besides a system row at the very start.
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: The costs of going on from each place after the last row, where rows can only be inserted.
AT_END = (0, 2 * INSERT, INSERT, 0)
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

#: Letter, cost, next place, and whether the edit takes the row.
Arc = tuple[str, int, int, bool]


def _arcs(initial: str, fault: str) -> list[list[Arc]]:
    """The edits from each place before a row whose role begins with ``initial``."""
    arcs: list[list[Arc]] = []
    more = TRUNCATED if fault == "truncated" else 0
    for place, after in enumerate(NEXT):
        here = [("D", DELETE, place, True), ("I", INSERT, after, False)]
        if fault not in ("blank", "duplicate"):
            if initial == "s" and place == NOTHING:
                here.append(("K", more, SYSTEM, True))
            here.append(("K", more, after, True) if initial == ROLES[after][0] else ("R", REROLE + more, after, True))
        arcs.append(here)
    return arcs


@lru_cache(1 << 16)
def auction(initial: str, fault: str, beyond: tuple[int, ...]) -> tuple[tuple[int, ...], tuple[str, ...]]:
    """The converged prices of the places before a row, given those ``beyond`` it, and the edits from each place.

    The edits are the letters up to the one that takes the row, then the place reached.
    """
    arcs, prices = _arcs(initial, fault), [0] * 4

    def total(arc: Arc) -> int:
        return arc[1] + (beyond if arc[3] else prices)[arc[2]]

    for origin in range(4):
        path = [origin]
        while True:
            here = path[-1]
            best = min(arcs[here], key=total)
            if prices[here] < total(best):
                prices[here] = total(best)
                path = path[:-1] or [origin]
            elif best[3]:
                break
            else:
                path.append(best[2])
    ways = []
    for place in range(4):
        letters, taken = "", False
        while not taken:
            letter, _, place, taken = min(arc for arc in arcs[place] if total(arc) == prices[place])
            letters += letter
        ways.append(f"{letters}{place}")
    return tuple(prices), tuple(ways)


def _price(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds to each row the edits from every place before it; a conversation's last row comes first."""
    last, beyond = object(), AT_END
    for batch in batches:
        ways = []
        for conversation, initial, fault in zip(*(batch.column(c).to_pylist() for c in ("conversation", "initial", "fault"))):
            if conversation != last:
                last, beyond = conversation, AT_END
            least = min(beyond)  # only differences matter, and few of those occur
            beyond, found = auction(initial, fault, tuple(p - least for p in beyond))
            ways.append(found)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ways, pa.list_(pa.string()))], [*batch.schema.names, "ways"])


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """``(conversation, edit, row, role, text)`` for every edit in order, then one without an edit at each conversation's end.

    Inserted rows have no ``row``.
    """
    last, place = None, NOTHING

    def insert(conversation, place: int) -> tuple:
        return conversation, "I", None, ROLES[NEXT[place]], ""

    def finish(conversation, place: int) -> Iterator[tuple]:
        while AT_END[place]:
            yield insert(conversation, place)
            place = NEXT[place]
        yield conversation, "", None, None, None

    for batch in batches:
        for row in batch.to_pylist():
            conversation = row["conversation"]
            if last and conversation != last[0]:
                yield from finish(last[0], place)
                place = NOTHING
            last, way = (conversation,), row["ways"][place]
            for _ in way[:-2]:
                yield insert(conversation, place)
                place = NEXT[place]
            edit, place = way[-2], int(way[-1])
            yield conversation, edit, row, ROLES[place] if edit == "R" else row["role"], row["text"]
    if last:
        yield from finish(last[0], place)


def _priced(rows: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """The rows with their faults and possible edits, each conversation in order in one partition."""
    filled = {name: F.coalesce(rows[c].cast("string"), F.lit(" ")).alias(name) for name, c in (("role", role), ("text", text))}
    rows = rows.select(rows[conversation].alias("conversation"), rows[turn].cast("long").alias("turn"), *filled.values())
    earlier = Window.partitionBy("conversation", "role", "text").orderBy(F.asc_nulls_first("turn"))
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank")
        .when(F.row_number().over(earlier) > 1, "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
        .otherwise("")
    )
    found = rows.repartition("conversation").withColumns({"initial": F.substring("role", 1, 1), "fault": fault})
    backwards = found.sortWithinPartitions("conversation", F.desc_nulls_last("turn"), F.desc("role"), F.desc("text"))
    priced = backwards.mapInArrow(_price, ", ".join(f"{name} {kind}" for name, kind in found.dtypes) + ", ways array<string>")
    return priced.sortWithinPartitions("conversation", F.asc_nulls_first("turn"), "role", "text")


def repair(rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The mended conversations, one row for each row kept or inserted: conversation, place (from 0), turn, role, text and edit.

    Inserted rows have no turn.
    """

    def mended(batches):
        place = 0
        for conversation, edit, row, role, text in _walk(batches):
            if edit and edit != "D":
                yield conversation, place, row and row["turn"], role, text, edit
                place += 1
            elif not edit:
                place = 0

    def run(batches):
        for first in batches:
            kinds = {"conversation": first.schema.field("conversation").type, "place": pa.int64(), "turn": pa.int64(), "role": pa.string(), "text": pa.string(), "edit": pa.string()}
            yield from batches_of(mended(chain([first], batches)), kinds)

    priced = _priced(rows, conversation, turn, role, text)
    return priced.mapInArrow(run, f"conversation {dict(priced.dtypes)['conversation']}, place long, turn long, role string, text string, edit string")


class _Report:
    """What is known of one conversation while its edits pass by."""

    def __init__(self):
        self.counts = dict.fromkeys(COUNTS, 0)
        self.letters, self.digest, self.lines = [], hashlib.sha256(), 0
        self.first_turn = self.turn = self.initial = None
        self.turns = 0

    def add(self, edit: str, row: dict | None, role: str, text: str) -> None:
        self.letters.append(edit)
        self.counts["cost"] += {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[edit]
        if edit != "D":
            self.digest.update(("\n" * (self.lines > 0) + f"{role}:{text}").encode())
            self.lines += 1
        if row is None:
            return
        if row["fault"]:
            self.counts[row["fault"]] += 1
            self.counts["cost"] += TRUNCATED * (row["fault"] == "truncated" and edit != "D")
        self.counts["illegal"] += self.initial is not None and self.initial + row["initial"] not in ("su", "ua", "au")
        self.initial = row["initial"]
        if row["turn"] is not None and row["turn"] != self.turn:
            self.first_turn = row["turn"] if self.turn is None else self.first_turn
            self.turn, self.turns = row["turn"], self.turns + 1

    def result(self) -> tuple:
        if self.turns:
            self.counts["gaps"] = self.turn - self.first_turn + 1 - self.turns
        return *self.counts.values(), "".join(self.letters), self.digest.hexdigest()


def audit(rows: DataFrame, conversations: DataFrame | None = None, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: what is wrong with it, what mending costs, the edits and a digest of the result.

    ``gaps`` counts the turns missing between the first and the last one,
    ``illegal`` the neighbours whose roles may not follow each other, and
    ``repaired_sha256`` is taken over the mended rows as ``role:text`` lines. Ids in
    ``conversations`` that have no rows count as empty conversations.
    """

    def reports(batches):
        report = _Report()
        for conversation, edit, *rest in _walk(batches):
            if edit:
                report.add(edit, *rest)
            else:
                yield conversation, *report.result()
                report = _Report()

    def run(batches):
        for first in batches:
            kinds = {"conversation": first.schema.field("conversation").type, **dict.fromkeys(COUNTS, pa.int64()), "audit": pa.string(), "repaired_sha256": pa.string()}
            yield from batches_of(reports(chain([first], batches)), kinds)

    priced = _priced(rows, conversation, turn, role, text)
    counts = ", ".join(f"{c} long" for c in COUNTS)
    found = priced.mapInArrow(run, f"conversation {dict(priced.dtypes)['conversation']}, {counts}, audit string, repaired_sha256 string")
    if conversations is None:
        return found
    ids = conversations.select(conversations[conversation].alias("id")).distinct()
    empty = {**dict.fromkeys(COUNTS, F.lit(0).cast("long")), "audit": F.lit(""), "repaired_sha256": F.sha2(F.lit("").cast("binary"), 256)}
    joined = ids.join(found, ids["id"].eqNullSafe(found["conversation"]), "left")
    return joined.select(F.col("id").alias("conversation"), *(F.coalesce(F.col(c), none).alias(c) for c, none in empty.items()))
