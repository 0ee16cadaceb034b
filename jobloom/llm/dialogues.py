"""Repairing conversations whose turns are missing, empty, repeated or under a wrong role.

A conversation is an optional system turn and then pairs of a user's turn and an
assistant's.  An LR parser reads the roles and, at each turn, follows every edit that
could mend what doesn't fit: keep the turn, give it another role, delete it, or insert
an empty one before it.  The parses share one graph-structured stack.  Where two of
them have the same state on top, only the cheaper one goes on; of equally cheap ones,
that whose edits come first in ASCII order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from jobloom.llm.words import text_slices

#: The grammar is  talk = nothing | pairs;  pairs = u a | s u a | pairs u a.
#: The state after a role, how many roles and pairs the finished rules take off the stack, and the state after pairs.
SHIFT = {(0, "s"): 2, (0, "u"): 1, (1, "a"): 6, (2, "u"): 3, (3, "a"): 7, (4, "u"): 5, (5, "a"): 8}
REDUCE = {6: 2, 7: 3, 8: 3}
PAIRS, WHOLE = 4, (0, 4)
#: What an edit costs: another role, a deleted turn, an inserted one, a kept turn that breaks off.
REROLE, DELETE, INSERT, BROKEN = 1, 2, 5, 5
#: With so much more cost than another parse, none can win: two inserted turns and a deleted one bring any parse in line.
SPARE = 2 * INSERT + DELETE
ROLES = {"u": "user", "a": "assistant"}

FINE, BLANK, DUPLICATE, TRUNCATED = range(4)
#: Turns after which what all parses agree on is written out.
SETTLE_TURNS = 256

#: The state on top and the stack below it.
Stack = tuple[int, "Stack | None"]
#: A parse on its way: cost, the parse it continues (in the order of their edits), its new edits and roles, and its stack.
Parse = tuple[int, int, str, tuple[str, ...], Stack]


def shifted(stack: Stack, role: str) -> Stack | None:
    """The stack after one more role, with finished rules replaced; None if the role can't follow."""
    state = SHIFT.get((stack[0], role))
    if state is None:
        return None
    stack = (state, stack)
    for _ in range(REDUCE.get(state, 0)):
        stack = stack[1]
    return (PAIRS, stack) if state in REDUCE else stack


def merged(found: dict[int, Parse], parse: Parse) -> bool:
    """Add a parse unless one with the same state on top is cheaper or has earlier edits."""
    top = parse[4][0]
    if top in found and found[top][:3] <= parse[:3]:
        return False
    found[top] = parse
    return True


def with_inserts(tops: tuple[tuple[Stack, int], ...]) -> dict[int, Parse]:
    """The best parse for each state that inserted turns can lead to."""
    found: dict[int, Parse] = {}
    new = [(cost, k, "", (), stack) for k, (stack, cost) in enumerate(tops)]
    while new:
        new = [parse for parse in new if merged(found, parse)]
        new = [(cost + INSERT, k, edits + "I", (*roles, role), after) for cost, k, edits, roles, stack in new for role in ROLES if (after := shifted(stack, role))]
    return found


@lru_cache(maxsize=1 << 16)
def step(tops: tuple[tuple[Stack, int], ...], role: str, fault: int) -> tuple[int, tuple[Parse, ...]]:
    """All parses after one more turn, in the order of their edits, and the least cost, which theirs are counted from.

    Only cost differences matter, so few combinations occur and each is worked out once.
    """
    found: dict[int, Parse] = {}
    for cost, k, edits, roles, stack in with_inserts(tops).values():
        merged(found, (cost + DELETE, k, edits + "D", (*roles, ""), stack))
        if fault in (BLANK, DUPLICATE):
            continue
        cost += BROKEN if fault == TRUNCATED else 0
        if after := shifted(stack, role):
            merged(found, (cost, k, edits + "K", (*roles, role), after))
        for other in ROLES:
            if after := shifted(stack, other):
                merged(found, (cost + REROLE, k, edits + "R", (*roles, other), after))
    least = min(parse[0] for parse in found.values())
    kept = [(parse[0] - least, *parse[1:]) for parse in found.values() if parse[0] - least <= SPARE]
    return least, tuple(sorted(kept, key=lambda parse: parse[1:3]))


class Repair:
    """The cheapest repair of one conversation, found turn by turn.

    Every parse remembers its edits as a linked list.  Parses that differ soon share all but their last
    edits; what they share is handed out and forgotten, so a conversation of any length needs little memory.
    """

    def __init__(self) -> None:
        self.cost = 0
        self.tops: tuple[tuple[Stack, int], ...] = (((0, None), 0),)
        self.paths: list = [None]

    def add(self, role: str, text: str, fault: int) -> None:
        least, parses = step(self.tops, role[:1], fault)
        self.cost += least
        self.paths = [[self.paths[k], edits, roles, (role, text)] for _, k, edits, roles, _ in parses]
        self.tops = tuple((stack, cost) for cost, _, _, _, stack in parses)

    def finish(self) -> None:
        """Choose the cheapest parse that is a whole conversation."""
        found = with_inserts(self.tops)
        cost, k, edits, roles, _ = min(found[state] for state in WHOLE if state in found)
        self.cost += cost
        self.paths = [[self.paths[k], edits, roles, None]]

    def settled(self) -> Iterator[tuple[str, str | None, str | None]]:
        """The edits that all parses share and that were not handed out before, each with its turn after the edit."""
        shared = self.paths
        while len({id(path) for path in shared}) > 1:
            shared = [path[0] for path in shared]
        path, steps = shared[0], []
        while path is not None:
            steps.append(tuple(path[1:]))
            path = path[0]
        if steps:
            shared[0][:] = [None, "", (), None]
        for edits, roles, turn in reversed(steps):
            for edit, role in zip(edits, roles):
                if edit == "D":
                    yield edit, None, None
                elif edit == "I":
                    yield edit, ROLES[role], ""
                else:
                    yield edit, turn[0] if edit == "K" else ROLES[role], turn[1]


def judged(turns: DataFrame) -> DataFrame:
    """``turns`` with ``fault``: blank, else a repeat of an earlier turn, else broken off, else fine.

    A null role or text counts as one space.
    """
    role, text = (F.coalesce(name, F.lit(" ")) for name in ("role", "text"))
    own = turns.select("conv_id", F.col("turn").cast("long"), role.alias("role"), text.alias("text"))
    earlier = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    last = F.right(F.rtrim("text", F.lit(" \t\n\x0b\x0c\r")), F.lit(1))
    blank: Column = last == ""
    return own.withColumn("again", F.row_number().over(earlier) > 1).withColumn(
        "fault", F.when(blank, BLANK).when(F.col("again"), DUPLICATE).when(~last.isin(".", "!", "?"), TRUNCATED).otherwise(FINE)
    )


REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
NO_TURNS = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}


def parsed(turns: DataFrame, report: bool) -> DataFrame:
    """Repair every conversation; give one row for each, or one for each turn that it has afterwards.

    Turns come in order to one task for each conversation and stream through it, so that a conversation
    with a large share of all turns is never held as a whole.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {kind}, {REPORT}" if report else f"conv_id {kind}, place long, edit string, role string, text string"
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        own = None

        def taken() -> pa.RecordBatch:
            columns = list(zip(*rows)) or [()] * len(fields)
            rows.clear()
            return pa.record_batch([pa.array(column, field.type) for column, field in zip(columns, fields)], schema=fields)

        def written() -> None:
            for edit, role, text in own["repair"].settled():
                own["audit"].append(edit)
                if role is None:
                    continue
                if report:
                    own["digest"].update(f"{'\n' if own['place'] else ''}{role}:{text}".encode("utf-8", "replace"))
                else:
                    rows.append((own["conv_id"], own["place"], edit, role, text))
                own["place"] += 1

        def closed() -> None:
            own["repair"].finish()
            written()
            if report:
                gaps = own["last"] - own["first"] + 1 - own["distinct"] if own["distinct"] else 0
                faults = own["faults"]
                rows.append((own["conv_id"], gaps, faults[BLANK], faults[DUPLICATE], faults[TRUNCATED], own["illegal"], own["repair"].cost, "".join(own["audit"]), own["digest"].hexdigest()))

        for batch in text_slices(batches):
            for conv_id, turn, role, text, fault in zip(*(column.to_pylist() for column in batch.columns)):
                if own is None or own["conv_id"] != conv_id:
                    if own:
                        closed()
                    own = {"conv_id": conv_id, "repair": Repair(), "audit": [], "digest": hashlib.sha256(), "place": 0, "faults": [0] * 4, "illegal": 0, "before": None, "turns": 0, "distinct": 0, "first": None, "last": None}
                if turn is not None and turn != own["last"]:
                    own["first"] = turn if own["first"] is None else own["first"]
                    own["last"], own["distinct"] = turn, own["distinct"] + 1
                own["illegal"] += own["before"] is not None and own["before"] + role[:1] not in ("su", "ua", "au")
                own["before"] = role[:1]
                own["faults"][fault] += 1
                own["repair"].add(role, text, fault)
                own["turns"] += 1
                if own["turns"] % SETTLE_TURNS == 0:
                    written()
            yield taken()
        if own:
            closed()
            yield taken()

    ordered = judged(turns).repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text", "again")
    return ordered.select("conv_id", "turn", "role", "text", F.col("fault").cast("int")).mapInArrow(run, schema)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The turns that every conversation has after its repair: conv_id, place (from 0), edit, role, text.

    ``edit`` is K for a kept turn, R for one with another role and I for an inserted one.
    """
    return parsed(turns, report=False)


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """What was wrong with every conversation, and its cheapest repair.

    ``turns`` needs conv_id, turn, role and text; turns with equal numbers are taken in the order of role
    and text, those without a number come first, and repeated rows are duplicates.  ``gaps`` counts the
    turn numbers missing between the first and the last one, ``illegal`` the neighbours whose roles can't
    follow each other.  ``audit`` has a letter for each edit (Keep, Rerole, Delete, Insert) and
    ``repaired_sha256`` digests the repaired turns as lines of role:text.  Each id in ``conversations``
    gets a row, also one without turns.
    """
    report = parsed(turns, report=True)
    if conversations is None:
        return report
    ids = conversations.select("conv_id").distinct().withColumnRenamed("conv_id", "id")
    counts = [name for name in report.columns[1:] if name not in NO_TURNS]
    return ids.join(report, F.col("id").eqNullSafe(F.col("conv_id")), "left").select(F.col("id").alias("conv_id"), *(F.coalesce(name, F.lit(0).cast("long")).alias(name) for name in counts), *(F.coalesce(name, F.lit(value)).alias(name) for name, value in NO_TURNS.items()))
