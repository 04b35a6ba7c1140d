"""Conversation repair against trying all edits."""

from __future__ import annotations

import random
import re

from fleetlens.llm.repair import cheapest_edits, repair_conversations, repair_digests

SCHEMA = "conv_id long, turn long, role string, text string"


def every_repair(initials: list[str], faults: list[str]) -> tuple[int, str]:
    """Cost and edits of the best of all repairs, found by trying them."""
    best = (4 * len(initials), "D" * len(initials))

    def extend(at: int, roles: str, cost: int, edits: str, inserted: int) -> None:
        nonlocal best
        if cost > best[0]:
            return
        if at == len(initials):
            if re.fullmatch("(s?(ua)+)?", roles):
                best = min(best, (cost, edits))
        else:
            extend(at + 1, roles, cost + 4, edits + "D", 0)
            if faults[at] not in ("blank", "duplicate"):
                stays = cost + (3 if faults[at] else 0)
                if initials[at]:
                    extend(at + 1, roles + initials[at], stays, edits + "K", 0)
                for role in "ua":
                    extend(at + 1, roles + role, stays + 3, edits + "R", 0)
        if inserted < 3:
            for role in "ua":
                extend(at, roles + role, cost + 3, edits + "I", inserted + 1)

    extend(0, "", 0, "", 0)
    return best


def test_edits_equal_the_best_of_all(spark):
    draw = random.Random(3)
    for _ in range(600):
        size = draw.randrange(6)
        initials = draw.choices(["s", "u", "a", "u", "a", "", "t"], k=size)
        faults = draw.choices(["", "", "", "truncated", "blank", "duplicate"], k=size)
        assert cheapest_edits(initials, faults) == every_repair(initials, faults)


def test_faults_and_repaired_turns(spark):
    # Made-up turns.
    turns = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"), (1, 3, "user", "More"), (1, 3, "user", "More"), (1, None, "system", "Be kind."),
        (2, 5, None, None), (2, 6, "user", " \t"), (None, 0, "assistant", "Yes."), (4, 0, "user", "word " * 200_000 + "."), (4, 1, "assistant", "Ok."),
    ]
    table = spark.createDataFrame(turns, SCHEMA)
    ids = table.select("conv_id").union(spark.createDataFrame([(3,), (3,)], "conv_id long"))
    got = {r.conv_id: r for r in repair_conversations(table.selectExpr("*", "1 AS cost", "2 AS said"), ids).collect()}
    assert set(got) == {1, 2, 3, 4, None}
    assert (got[1].gaps, got[1].duplicate, got[1].truncated, got[1].illegal, got[1].cost, got[1].audit) == (1, 1, 1, 1, 8, "KKKDD")
    assert [t.role for t in got[1].repaired] == ["system", "user", "assistant"]
    assert (got[2].blank, got[2].audit, got[2].repaired) == (2, "DD", [])
    assert (got[3].cost, got[3].audit, got[3].gaps) == (0, "", 0)
    assert (got[4].audit, len(got[4].repaired[0].text)) == ("KK", 1_000_001)
    assert [(t.role, t.text) for t in got[None].repaired] == [("user", ""), ("assistant", "Yes.")]
    assert repair_digests(table.limit(0), ids.limit(0)).collect() == []
