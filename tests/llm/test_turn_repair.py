"""Conversation repair against trying every short edit script.  All turns are made up for the tests."""

import itertools
import random
import re

from lendlake.llm import turn_repair


def every_repair(codes):
    """(cost, audit) of the best edit script by trying all of them, with up to two insertions in each place."""
    best = (3 * len(codes), "D" * len(codes))
    inserts = [["I"] * n for n in range(3)]
    for plan in itertools.product(*([inserts, "KRD"] * len(codes)), inserts):
        audit = "".join("".join(x) for x in plan)
        for roles in itertools.product("ua", repeat=audit.count("I") + audit.count("R")):
            cost, row, new, out, good = 0, 0, iter(roles), "", True
            for edit in audit:
                code = codes[row] if edit != "I" else ""
                good &= not (code == "-" and edit != "D")
                cost += {"K": 0, "R": 2, "D": 3, "I": 2}[edit] + (code.isupper() and edit in "KR")
                out += "" if edit == "D" else code.lower() if edit == "K" else next(new)
                row += edit != "I"
            if good and re.fullmatch("(s?(ua)+)?", out):
                best = min(best, (cost, audit))
    return best


def test_cheapest_repair_is_the_best_of_all():
    dice = random.Random(7)
    cases = ["", "u", "a", "s", "U", "-", "x", "su", "ss", "aa"] + ["".join(dice.choices("suaSUA-x", k=2 + i % 5 // 4)) for i in range(40)]
    for codes in cases:
        assert turn_repair.parse(codes) == every_repair(codes), codes


def test_long_conversations_take_time_in_proportion():
    cost, audit = turn_repair.parse("s" + "ua" * 20_000 + "u")
    assert (cost, len(audit)) == (2, 40_003) and audit.endswith("KI")


def result(spark, rows):
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, repair string")
    return {r.conv_id: r for r in turn_repair.repaired(df).collect()}


def test_faults_and_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be kind.", "x"), (1, 1, "user", "Hi!", "x"), (1, 3, "user", "Hi!", "x"), (1, 4, "assistant", "Well", "x"), (1, 7, "assistant", " \t", "x"),
        (2, None, "user", None, None), (3, 5, "assistant", "Yes.\n", None), (3, None, None, "What?", None), (3, 5, "assistant", "Yes.\n", None)]
    found = result(spark, rows)
    r = found[1]
    assert (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) == (3, 1, 1, 1, 2, 7, "KKDKD")
    assert [tuple(x) for x in r.repaired] == [("system", "Be kind."), ("user", "Hi!"), ("assistant", "Well")]
    assert (found[2].blank, found[2].gaps, found[2].audit, found[2].repaired) == (1, 0, "D", [])
    assert (found[3].audit, found[3].cost, found[3].illegal, found[3].duplicate) == ("RKD", 5, 2, 1)
    assert [tuple(x) for x in found[3].repaired] == [("user", "What?"), ("assistant", "Yes.\n")]


def test_one_long_conversation_and_an_empty_table(spark):
    rows = [(1, i, "ua"[i % 2], f"Turn {i}.", None) for i in range(20_001)]
    assert result(spark, [])  == {}
    (found,) = result(spark, rows).values()
    assert found.illegal == 0 and found.cost == 2 and len(found.repaired) == 20_002 and found.repaired[-1].text == ""
