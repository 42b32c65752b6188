"""Conversation repair against a search through all edits. All turns are made up."""

import itertools
import random
import re
from hashlib import sha256

from pyspark.sql import functions as F

from tidemark.llm.conversation_repair import Repair, Turn, describe_repairs, repair_conversations

COLUMNS = "conv_id BIGINT, turn BIGINT, role STRING, text STRING, fault INT, key STRING"


def cheapest(rows):
    """The cheapest edits by trying all, with up to two inserted turns before each row and at the end."""
    found = []
    for gaps in itertools.product(range(3), repeat=len(rows) + 1):
        for kinds in itertools.product("KRD", repeat=len(rows)):
            if any(k != "D" and r.fault in ("blank", "duplicate") for k, r in zip(kinds, rows)):
                continue
            cost = 3 * sum(gaps) + sum({"K": 0, "R": 3, "D": 4}[k] + 3 * (k != "D" and r.fault == "truncated") for k, r in zip(kinds, rows))
            audit = "".join("I" * g + k for g, k in zip(gaps, kinds)) + "I" * gaps[-1]
            free = ["ua"] * gaps[0]
            for k, r, g in zip(kinds, rows, gaps[1:]):
                free += {"D": [], "K": [r.role[:1]], "R": ["ua"]}[k] + ["ua"] * g
            if any(re.fullmatch("(s?(ua)+)?", "".join(roles)) for roles in itertools.product(*free)):
                found.append((cost, audit))
    return min(found)


def test_edits_are_the_cheapest_and_first_in_order():
    pick = random.Random(3)
    for _ in range(200):
        rows = [
            Turn(i, pick.choice(["system", "user", "user", "assistant", " "]), "x", pick.choice([None, None, None, "blank", "truncated"]))
            for i in range(pick.randint(1, 3))
        ]
        edits = []
        repair = Repair(lambda kind, row, role: edits.append(kind))
        for row in rows:
            repair.add(row)
        repair.finish()
        assert (repair.cost, "".join(edits)) == cheapest(rows), rows


def test_long_conversations_leave_only_open_edits_in_memory():
    sent = []
    repair = Repair(lambda *edit: sent.append(edit))
    for i in range(20_000):
        repair.add(Turn(i, "assistant" if i % 2 else "user", "x", None))
    assert len(sent) > 19_990


ROWS = [
    (1, 0, "user", "Hello?", 1, "k"), (1, 1, "assistant", "Hi.", 1, "k"),
    (2, 0, "user", "One", 1, "k"), (2, 3, "user", "", 1, "k"), (2, 4, "assistant", "Two.", 1, "k"), (2, 4, "assistant", "Two.", 1, "k"),
    (3, None, None, None, 1, "k"), (3, 5, "user", "Who?\n", 1, "k"), (3, 6, "user", "Who?\n", 1, "k"),
    (None, 7, "user", "Why?", 1, "k"), (None, 8, "assistant", "long. " * 50_000, 1, "k"),
]


def test_figures_of_odd_conversations(spark):
    rows = spark.createDataFrame(ROWS, COLUMNS).repartition(3)
    ids = spark.createDataFrame([(1,), (2,), (3,), (None,), (9,), (9,)], "conv_id BIGINT")
    got = {r["conv_id"]: tuple(r)[1:] for r in describe_repairs(rows, ids).collect()}
    digest = lambda text: sha256(text.encode()).hexdigest()
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KK", digest("user:Hello?\nassistant:Hi.")),
        2: (2, 1, 1, 1, 2, 11, "KDKD", digest("user:One\nassistant:Two.")),
        3: (0, 1, 1, 0, 2, 11, "DKDI", digest("user:Who?\n\nassistant:")),
        None: (0, 0, 0, 0, 0, 0, "KK", digest("user:Why?\nassistant:" + "long. " * 50_000)),
        9: (0, 0, 0, 0, 0, 0, "", digest("")),
    }


def test_edits_give_the_repaired_text(spark):
    rows = spark.createDataFrame(ROWS, COLUMNS)
    edits = repair_conversations(rows).where("conv_id = 2").orderBy("place").collect()
    assert [tuple(e)[1:] for e in edits] == [
        (0, "K", 0, "truncated", "user", "One"), (1, "D", 3, "blank", None, None),
        (2, "K", 4, None, "assistant", "Two."), (3, "D", 4, "duplicate", None, None),
    ]
    empty = rows.where(F.lit(False))
    assert repair_conversations(empty).count() == 0 and describe_repairs(empty).count() == 0
