"""Repairing the structure of conversations with the cheapest edits.

A sound conversation may begin with a system turn; after that user and assistant take turns, and
the assistant has the last word. Turns can be kept, given to the other speaker, deleted, or put in without text. Blank turns and
those seen before must go; a truncated turn costs a little if it stays.

The edits are found turn by turn (Viterbi): for each role that may have spoken last, the cheapest way to get there
survives, unless another one can do as it does for less. Survivors share most of their past, so they are kept as leaves of one tree whose nodes count what
hangs on them. As soon as all survivors have a common ancestor, the edits up to it are certain; they are given
out and forgotten. Only the part on which survivors still differ is held, and where two ways cost
the same, these whole parts decide, by the letters of their edits (Delete, Insert, Keep, Rerole).

Spark brings the turns of a conversation together and sorts them, on disk if need be; turns then stream
through the task, however long the conversation.

Defined results: turns are taken in order, those without a number first, equal numbers by role and text; a
missing role or text counts as one blank; repeated rows are duplicates; rows without a conversation id
form one conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructType

BLANKS = " \t\n\x0b\x0c\r"
#: Who speaks after the initial of the last role; "" stands for the beginning.
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
RELABEL, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1


def _ways_to_stay(last: str, initial: str) -> list[tuple[int, str, str, list[str | None]]]:
    """(cost, last role then, edits, role that each edit sets) of the ways to let a turn stay after the role ``last``."""
    then = NEXT[last]
    ways = [] if initial == then else [(RELABEL, then, "R", [ROLES[then]])]
    if initial == then or (initial == "s" and not last):
        ways.append((0, initial, "K", [None]))
    after = NEXT[then]
    ways.append((INSERT, after, "IK", [ROLES[then], None]) if initial == after else (INSERT + RELABEL, after, "IR", [ROLES[then], ROLES[after]]))
    return ways


STAY = {(last, initial): _ways_to_stay(last, initial) for last in NEXT for initial in ("s", "u", "a", "")}
#: What it costs at most to go on from the first role as one could from the second: a missing turn put in, a system turn deleted.
CATCH_UP = {("", "s"): 0, ("", "a"): 0, ("", "u"): INSERT, ("a", "s"): 0, ("a", ""): DELETE, ("a", "u"): INSERT, ("u", "a"): INSERT, ("u", "s"): INSERT, ("u", ""): INSERT + DELETE}
#: Edits that give the assistant the last word.
CLOSING = {"": ("", []), "a": ("", []), "u": ("I", ["assistant"]), "s": ("II", ["user", "assistant"])}


class Edit:
    """A node of the tree: an edit, the turn it leaves, its predecessor, and how many successors and survivors hang on it."""

    __slots__ = ("kind", "role", "text", "before", "held")

    def __init__(self, kind: str, role: str | None = None, text: str | None = None, before: Edit | None = None):
        self.kind, self.role, self.text, self.before, self.held = kind, role, text, before, 0


class Repair:
    """Finds the cheapest edits of one conversation; ``add`` and ``close`` return those that have become certain."""

    def __init__(self) -> None:
        self.certain = Edit("")
        self.certain.held = 1
        self.survivors = {"": (0, self.certain)}

    def _open_edits(self, leaf: Edit) -> str:
        """The letters of all edits after the last certain one, up to ``leaf``."""
        kinds = []
        while leaf is not self.certain:
            kinds.append(leaf.kind)
            leaf = leaf.before
        return "".join(reversed(kinds))

    def _go_on(self, ways: Iterable[tuple], role: str = "", text: str = "") -> list[Edit]:
        """Of (cost, last role then, leaf, edits, roles set) keep the best way to each role, and drop what nothing hangs on."""
        best = {}
        for way in ways:
            rival = best.get(way[1])
            if rival and way[0] == rival[0]:
                better = self._open_edits(way[2]) + way[3] < self._open_edits(rival[2]) + rival[3]
            else:
                better = not rival or way[0] < rival[0]
            if better:
                best[way[1]] = way
        old, self.survivors = self.survivors, {}
        for cost, last, leaf, kinds, roles in best.values():
            if any(cost > other[0] + CATCH_UP.get((other[1], last), cost) for other in best.values()):
                continue  # never part of the cheapest repair
            for kind, new_role in zip(kinds, roles, strict=True):
                leaf.held += 1
                leaf = Edit(kind, new_role or role, "" if kind == "I" else text if kind != "D" else None, leaf)
            leaf.held += 1
            self.survivors[last] = (cost, leaf)
        for _, leaf in old.values():
            leaf.held -= 1
            while not leaf.held:
                leaf = leaf.before
                leaf.held -= 1
        return self._settled()

    def _settled(self) -> list[Edit]:
        """Edits that all survivors share."""
        if self.certain.held > 1:
            return []
        leaf, path, shared = next(iter(self.survivors.values()))[1], [], []
        while leaf is not self.certain:
            path.append(leaf)
            leaf = leaf.before
        while path and self.certain.held == 1:
            self.certain = path.pop()
            self.certain.before = None
            shared.append(self.certain)
        return shared

    def add(self, role: str, text: str, must_go: bool, truncated: bool) -> list[Edit]:
        initial = role[:1] if role[:1] in NEXT else ""
        ways = [(cost + DELETE, last, leaf, "D", [None]) for last, (cost, leaf) in self.survivors.items()]
        if not must_go:
            extra = TRUNCATED * truncated
            ways += [(cost + more + extra, then, leaf, *edits) for last, (cost, leaf) in self.survivors.items() for more, then, *edits in STAY[last, initial]]
        return self._go_on(ways, role, text)

    def close(self) -> tuple[int, list[Edit]]:
        """The cost of the cheapest survivor, and its last edits."""
        rest = self._go_on((cost + INSERT * len(CLOSING[last][0]), "a", leaf, *CLOSING[last]) for last, (cost, leaf) in self.survivors.items())
        return self.survivors["a"][0], rest


class Conversation:
    """Faults, edits and a digest of one conversation, kept up to date turn by turn."""

    def __init__(self, name: int | None):
        self.name, self.repair, self.audit, self.digest, self.cost = name, Repair(), [], hashlib.sha256(), 0
        self.blank = self.duplicate = self.truncated = self.illegal = self.numbers = self.left = 0
        self.first = self.number = self.role = None

    def add(self, number: int | None, role: str, text: str, seen: bool) -> list[Edit]:
        if number is not None and number != self.number:
            self.first, self.number = number if self.first is None else self.first, number
            self.numbers += 1
        self.illegal += self.role is not None and self.role + role[:1] not in ("su", "ua", "au")
        self.role = role[:1]
        end = text.rstrip(BLANKS)[-1:]
        blank, duplicate, truncated = not end, bool(end) and seen, bool(end) and not seen and end not in ".!?"
        self.blank += blank
        self.duplicate += duplicate
        self.truncated += truncated
        return self._note(self.repair.add(role, text, blank or duplicate, truncated))

    def close(self) -> list[Edit]:
        self.cost, rest = self.repair.close()
        return self._note(rest)

    def _note(self, edits: list[Edit]) -> list[Edit]:
        for edit in edits:
            self.audit.append(edit.kind)
            if edit.kind != "D":
                self.digest.update(("\n" * (self.left > 0) + f"{edit.role}:{edit.text}").encode())
                self.left += 1
        return edits

    def report(self) -> tuple:
        gaps = 0 if self.first is None else self.number - self.first + 1 - self.numbers
        return self.name, gaps, self.blank, self.duplicate, self.truncated, self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest()


REPORT = StructType().add("conv_id", LongType())
for _count in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"):
    REPORT = REPORT.add(_count, LongType())
REPORT = REPORT.add("audit", StringType()).add("repaired_sha256", StringType())
TURNS = StructType().add("conv_id", LongType()).add("place", LongType()).add("edit", StringType()).add("role", StringType()).add("text", StringType())
#: Rows that a task hands over at a time.
ROWS = 4096


def _in_order(turns: DataFrame) -> DataFrame:
    """Turns sorted within their conversations, each with whether its role and text came before; one shuffle serves both sorts."""
    rows = turns.select(
        F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"), "there"
    ).repartition("conv_id")
    order = F.col("turn").asc_nulls_first()
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("there", order)) > 1
    return rows.withColumn("seen", seen).sortWithinPartitions("conv_id", order, "role", "text")


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Conversation, list[Edit], bool]]:
    """(conversation, edits that have become certain, whether these are its last)."""
    current = None
    for batch in batches:
        for name, number, role, text, there, seen in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if current is None or name != current.name:
                if current:
                    yield current, current.close(), True
                current = Conversation(name)
            if there:
                yield current, current.add(number, role, text, seen), False
    if current:
        yield current, current.close(), True


def _in_batches(rows: Iterable[tuple], schema: StructType) -> Iterator[pa.RecordBatch]:
    arrow, held = to_arrow_schema(schema), []
    batch = lambda: pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*held, strict=True), arrow, strict=True)], schema=arrow)
    for row in rows:
        held.append(row)
        if len(held) == ROWS:
            yield batch()
            held = []
    if held:
        yield batch()


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each conversation of ``turns`` (conv_id, turn, role, text): its faults, the edits, their cost, and a digest of what they leave.

    ``conversations`` (conv_id) names those that get a row even without turns.
    """
    rows = turns.select("conv_id", "turn", "role", "text", F.lit(True).alias("there"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(False).alias("there")).distinct(), allowMissingColumns=True)
    reports = lambda batches: _in_batches((conversation.report() for conversation, _, last in _repaired(batches) if last), REPORT)
    return _in_order(rows).mapInArrow(reports, REPORT)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, place, edit, role, text): the turns of each sound conversation in order, with the edit that each comes from."""

    def left(steps: Iterator[tuple[Conversation, list[Edit], bool]]) -> Iterator[tuple]:
        for conversation, edits, _ in steps:
            stay = [edit for edit in edits if edit.kind != "D"]
            for place, edit in enumerate(stay, conversation.left - len(stay) + 1):
                yield conversation.name, place, edit.kind, edit.role, edit.text

    return _in_order(turns.withColumn("there", F.lit(True))).mapInArrow(lambda batches: _in_batches(left(_repaired(batches)), TURNS), TURNS)
