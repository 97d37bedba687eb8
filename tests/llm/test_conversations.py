"""Repair of conversations, compared with a search over all edits."""

from heapq import heappop, heappush
import random
import re

from pyspark.sql import functions as F

from soundtrail.llm.conversation_repair import cheapest_repair, conversation_checksums, repair, repaired_turns

SOUND = re.compile("(s?(ua)+)?")


def best_by_search(turns: str) -> tuple[int, str]:
    """Cheapest edits, then the first in the alphabet, by trying them in order of cost and letters."""
    queue, most = [(0, "", 0, "")], len(turns) + 4
    while queue:
        cost, letters, read, roles = heappop(queue)
        if read == len(turns) and SOUND.fullmatch(roles):
            return cost, letters
        if len(roles) < most:
            for role in "ua":
                heappush(queue, (cost + 2, letters + "I", read, roles + role))
        if read < len(turns):
            turn = turns[read]
            heappush(queue, (cost + 3, letters + "D", read + 1, roles))
            if turn != "x":
                extra = turn.isupper()
                heappush(queue, (cost + extra, letters + "K", read + 1, roles + turn.lower()))
                for role in "ua":
                    heappush(queue, (cost + 2 + extra, letters + "R", read + 1, roles + role))


def test_cheapest_repair_equals_search():
    random.seed(5)
    for _ in range(150):
        turns = "".join(random.choices("suaoxSUA", k=random.randint(0, 5)))
        expected = best_by_search(turns)
        for block in (1, 2, 64):
            assert cheapest_repair(iter(turns), block) == expected, turns


def test_long_conversations_repair_alike_in_any_blocks():
    random.seed(6)
    turns = "".join(random.choices("uuaaasxU", k=700))
    assert cheapest_repair(iter(turns), 7) == cheapest_repair(iter(turns), 64) == cheapest_repair(iter(turns), 1000)
    cost, letters = cheapest_repair(iter("u" * 50_000))
    assert len(letters) - letters.count("I") == 50_000 and cost == 50_000


# Turns made up for the test.
TURNS = [(1, 0, "user", "Hi there.", 7), (1, 1, "assistant", "Hello!", 7),
         (2, 0, "system", "Be kind.", 7), (2, 2, "user", "Why", 7), (2, 3, "user", "Why not?", 7),
         (3, None, None, None, 7), (3, 4, "user", " \n", 7), (4, 1, "user", "Again.", 7), (4, 1, "user", "Again.", 7),
         (5, 0, "tool", "x" * 100_000 + " ", 7), (None, 0, "assistant", "Nobody asked.", 7)]


def test_repair_of_a_table(spark):
    conversations = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string, audit int").repartition(4)
    plans, turns = repair(conversations)
    found = {row[0]: tuple(row)[1:] for row in plans.collect()}
    assert found == {1: (0, 0, 0, 0, 0, 0, "KK"), 2: (1, 0, 0, 1, 1, 3, "KKR"), 3: (0, 2, 0, 0, 1, 6, "DD"),
                     4: (0, 0, 1, 0, 1, 5, "KDI"), 5: (0, 0, 0, 1, 0, 3, "D"), None: (0, 0, 0, 0, 0, 2, "IK")}
    texts = {}
    for row in turns.orderBy("position").collect():
        texts.setdefault(row.conv_id, []).append((row.role, row.text))
    assert texts[1] == [("user", "Hi there."), ("assistant", "Hello!")]
    assert texts[2] == [("system", "Be kind."), ("user", "Why"), ("assistant", "Why not?")]
    assert texts[None] == [("user", ""), ("assistant", "Nobody asked.")]
    assert 3 not in texts and 5 not in texts
    sums = {row[0]: row[1] for row in conversation_checksums(turns).collect()}
    expected = plans.sparkSession.createDataFrame(
        [(k, "\n".join(f"{r}:{t}" for r, t in v)) for k, v in texts.items()], "k long, v string").select("k", F.sha2("v", 256))
    assert sums == {row[0]: row[1] for row in expected.collect()}


def test_repair_of_no_turns(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    plans, turns = repair(none)
    assert plans.count() == 0 and turns.count() == 0 and repaired_turns(none, plans).count() == 0
