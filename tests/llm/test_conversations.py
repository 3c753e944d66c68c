"""Repair of conversations. All turns here are made up for the tests."""

import random
import re

from eventide.llm import conversations
from eventide.llm.conversations import apply_audit, derive, faults, lightest_repair, repaired_conversations

TURNS = "conv_id long, turn long, role string, text string, gaps string"


def every_repair(turns, found, inserts):
    """All ways to edit ``turns`` with up to ``inserts`` inserted turns: (cost, audit, role initials)."""
    options = [(5 + c, "I" + a, r + rest) for r in "ua" for c, a, rest in every_repair(turns, found, inserts - 1)] if inserts else []
    if not turns:
        return [*options, (0, "", "")]
    for cost, audit, initials in every_repair(turns[1:], found[1:], inserts):
        options.append((cost + 2, "D" + audit, initials))
        if found[0] in ("", "truncated"):
            cost += 5 * bool(found[0])
            options.append((cost, "K" + audit, turns[0][0][:1] + initials if turns[0][0] else "?"))
            options += [(cost + 1, "R" + audit, r + initials) for r in "ua"]
    return options


def random_turns(pick, n):
    return [(pick.choice(["system", "user", "user", "assistant", "assistant", "tool", ""]),
             pick.choice(["Yes.", "No!", "Why?", "and", "", f"Number {pick.randrange(99)}."])) for _ in range(n)]


def test_repairs_match_brute_force():
    pick = random.Random(6)
    for n in (0, 1, 2, 3, 4, 5) * 40:
        turns = random_turns(pick, n)
        found = faults(turns)
        sound = [(c, a) for c, a, initials in every_repair(turns, found, 2) if re.fullmatch("(s?(ua)+)?", initials)]
        cost, audit = lightest_repair(turns, found)
        assert (cost, audit) == min(sound)
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in apply_audit(turns, audit)))


def test_long_conversations_are_derived_in_segments(monkeypatch):
    pick = random.Random(7)
    for _ in range(20):
        turns = random_turns(pick, 60)
        found = faults(turns)
        whole = next((cost, audit) for cost, audit, last in derive(turns, found, "") if last in conversations.ENDS)
        monkeypatch.setattr(conversations, "SEGMENT", pick.choice([1, 7, 20]))
        assert lightest_repair(turns, found) == whole


def test_conversations_table(spark):
    rows = [
        (1, 0, "user", "Hi!", "x"), (1, 1, "assistant", "Hello.", "x"),
        # A repeated question, an unfinished answer and a missing turn.
        (2, 0, "system", "Be kind.", "x"), (2, 1, "user", "Why?", "x"), (2, 1, "user", "Why?", "x"), (2, 4, "assistant", "Because", "x"),
        (3, None, None, None, None), (3, None, "user", "One.", None), (3, 5, "user", "Two.", None),
        (None, 1, "assistant", "Lost.", None),
        *[(4, i, "ua"[i % 2] + "x", f"Turn {i}.", "x") for i in range(600)],
    ]
    found = {r.conv_id: r for r in repaired_conversations(spark.createDataFrame(rows, TURNS).repartition(3)).collect()}
    assert tuple(found[1])[:-1] == (1, 0, 0, 0, 0, 0, 0, "KK")
    assert tuple(found[2])[:-1] == (2, 2, 0, 1, 1, 1, 6, "RRDD")
    assert [tuple(t) for t in found[2].turns] == [("user", "Be kind."), ("assistant", "Why?")]
    assert tuple(found[3])[:-1] == (3, 0, 1, 0, 0, 2, 3, "DKR")
    assert [t.role for t in found[3].turns] == ["user", "assistant"]
    assert (found[None].cost, found[None].audit, found[None].turns) == (2, "D", [])
    assert (found[4].cost, found[4].audit, len(found[4].turns)) == (0, "K" * 600, 600)
    assert repaired_conversations(spark.createDataFrame([], TURNS)).count() == 0
