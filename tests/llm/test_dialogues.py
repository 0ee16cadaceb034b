"""Repair of conversations, compared with a search through all edits.

All turns are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from jobloom.llm import dialogues

WHOLE = re.compile(r"(s?(ua)+)?")
ROLES = ("user", "assistant", "system", "tool")


def cheapest(turns):
    """The least (cost, audit) over every choice of edits with up to two inserted turns in one place, and the turns it leaves."""
    found = (10**9, "", [])
    choices = []
    for role, text, fault in turns:
        own = [(2, "D", [])]
        if fault not in (dialogues.BLANK, dialogues.DUPLICATE):
            extra = 5 if fault == dialogues.TRUNCATED else 0
            own += [(extra, "K", [(role, text)]), *((extra + 1, "R", [(other, text)]) for other in ("user", "assistant"))]
        choices.append(own)
    inserts = [(0, "", []), *((5, "I", [(role, "")]) for role in ("user", "assistant")), (10, "II", [("user", ""), ("assistant", "")]), (10, "II", [("assistant", ""), ("user", "")])]
    slots = [inserts]
    for own in choices:
        slots += [own, inserts]
    for edits in itertools.product(*slots):
        cost = sum(edit[0] for edit in edits)
        if cost > found[0]:
            continue
        left = [turn for edit in edits for turn in edit[2]]
        if WHOLE.fullmatch("".join(role[0] for role, _ in left)):
            found = min(found, (cost, "".join(edit[1] for edit in edits), left))
    return found


def test_every_short_conversation_is_repaired_at_the_least_cost():
    rng = random.Random(7)
    for _ in range(150):
        turns = [(rng.choice(ROLES), f"text {k}", rng.choice([0, 0, 0, 1, 2, 3])) for k in range(rng.randint(0, 3))]
        repair = dialogues.Repair()
        for turn in turns:
            repair.add(*turn)
        repair.finish()
        edits = list(repair.settled())
        assert (repair.cost, "".join(edit for edit, *_ in edits), [(role, text) for edit, role, text in edits if edit != "D"]) == cheapest(turns)


def test_memory_does_not_grow_with_a_conversation():
    rng = random.Random(8)
    repair, waiting = dialogues.Repair(), 0
    for k in range(20_000):
        repair.add(rng.choice(ROLES), "x", rng.choice([0, 0, 0, 1, 2, 3]))
        if k % 100 == 99:
            list(repair.settled())
            path, length = repair.paths[0], 0
            while path is not None:
                path, length = path[0], length + 1
            waiting = max(waiting, length)
    assert waiting < 20_000 / 100


def test_report_of_odd_conversations(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi!"),
        (2, 0, "user", "One."), (2, 3, "user", "One."), (2, 4, "assistant", "Two. \t"), (2, 4, "assistant", "Two. \t"),
        (3, None, None, "No role."), (3, 5, "assistant", None), (3, 7, "assistant", "cut off"),
        (None, 1, "user", "x" * 200_000 + "."),
    ]
    turns = spark.createDataFrame([(*row, "extra", 0) for row in rows], "conv_id long, turn long, role string, text string, fault string, place int")
    ids = spark.createDataFrame([(k,) for k in (1, 2, 3, 4, 4, None)], "conv_id long")
    got = {row[0]: tuple(row)[1:] for row in dialogues.repair_report(turns, ids).collect()}
    digest = lambda *own: hashlib.sha256("\n".join(own).encode()).hexdigest()
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.", "user:Hello?", "assistant:Hi!")),
        2: (2, 0, 2, 0, 2, 4, "KDKD", digest("user:One.", "assistant:Two. \t")),
        3: (1, 1, 0, 1, 2, 6, "DDD", digest("")),
        4: (0, 0, 0, 0, 0, 0, "", digest("")),
        None: (0, 0, 0, 0, 0, 2, "D", digest("")),
    }
    left = [(r.conv_id, r.place, r.edit, r.role) for r in dialogues.repaired_turns(turns).orderBy("conv_id", "place").collect()]
    assert left == [(1, 0, "K", "system"), (1, 1, "K", "user"), (1, 2, "K", "assistant"), (2, 0, "K", "user"), (2, 1, "K", "assistant")]
    assert dialogues.repair_report(turns.limit(0)).count() == 0
    assert dialogues.repair_report(turns.limit(0), ids).count() == 5
