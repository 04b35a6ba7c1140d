"""Repair of the turn structure of conversations.

A sound conversation is empty or has an optional system turn and then pairs
of a user and an assistant turn.  Faulty conversations are brought into that
form by the cheapest edits: delete a turn, insert an empty one, keep a turn,
or give it the role that fits.

The search is iterative-deepening A*.  It goes depth first through the edits
in the order of their initials and leaves a branch once its cost and the least
cost still to come exceed a bound.  The bound then rises to the smallest sum
that exceeded it.  A table keeps what each failed state needs at least, so no
state is searched twice in vain.  The first path that arrives is the answer:
the cheapest, and the first in ASCII order among equally cheap ones.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANK = " \t\n\v\f\r"
DELETE, INSERT, REROLE = 4, 3, 3
TRUNCATED = 3  # for a truncated turn that stays

# Which initials may follow the last one; a conversation may end before its first turn or after an assistant's.
FOLLOWING = {"": "su", "s": "u", "u": "a", "a": "u"}
ENDS = ("", "a")
NAMES = {"u": "user", "a": "assistant"}

COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
BATCH_CHARS = 4_000_000  # repaired text that one result batch holds before it goes back to Spark


def turn_faults(turns: list[tuple[str, str]]) -> list[str]:
    """The first fault of each (role, text): blank, duplicate, truncated or none."""
    seen, faults = set(), []
    for turn in turns:
        said = turn[1].strip(BLANK)
        if not said:
            faults.append("blank")
        elif turn in seen:
            faults.append("duplicate")
        else:
            faults.append("" if said[-1] in ".!?" else "truncated")
        seen.add(turn)
    return faults


def least_costs(initials: list[str], faults: list[str]) -> list[int]:
    """What the turns from each position on cost at least.

    Blank and repeated turns have to go, and truncated ones cost something
    even if they stay.  Of the turns that may stay, two neighbours that can't
    follow each other take one more edit; pairs without a common turn add up.
    """
    fixed, least = 0, [0]
    pairs = earlier = 0  # edits for the pairs among the turns so far, and without the last of them
    behind = None
    for initial, fault in zip(reversed(initials), reversed(faults)):
        if fault in ("blank", "duplicate"):
            fixed += DELETE
        else:
            fixed += TRUNCATED if fault else 0
            # A truncated turn that goes saves the cost of staying.
            edit = DELETE - TRUNCATED if fault else INSERT
            clash = behind is not None and behind[0] not in (FOLLOWING.get(initial) or "")
            pairs, earlier = max(pairs, earlier + min(edit, behind[1])) if clash else pairs, pairs
            behind = initial, edit
        least.append(fixed + pairs)
    return least[::-1]


def cheapest_edits(initials: list[str], faults: list[str]) -> tuple[int, str]:
    """Cost and initials of the edits that make the turns a sound conversation."""
    least, size = least_costs(initials, faults), len(initials)
    needed: dict[tuple[int, str], int] = {}

    def edits(at: int, last: str) -> Iterator[tuple[str, int, tuple[int, str]]]:
        fitting = FOLLOWING[last][-1]
        if at < size:
            yield "D", DELETE, (at + 1, last)
        yield "I", INSERT, (at, fitting)
        if at < size and faults[at] not in ("blank", "duplicate"):
            staying = TRUNCATED if faults[at] else 0
            if initials[at] and initials[at] in FOLLOWING[last]:
                yield "K", staying, (at + 1, initials[at])
            yield "R", REROLE + staying, (at + 1, fitting)

    bound = least[0]
    while True:
        # Each frame: state, cost left, edit that led here, its cost, edits to try, least cost among those that failed.
        frames = [[(0, ""), bound, "", 0, edits(0, ""), None]]
        while frames:
            state, left, edit, cost, untried, lacking = frame = frames[-1]
            if state[0] == size and state[1] in ENDS:
                return bound - left, "".join(f[2] for f in frames)
            for step, price, then in untried:
                total = price + needed.get(then, least[then[0]])
                if total <= left:
                    frames.append([then, left - price, step, price, edits(*then), None])
                    break
                frame[5] = total if frame[5] is None else min(frame[5], total)
            else:
                frames.pop()
                needed[state] = frame[5]
                if frames:
                    outer, total = frames[-1], cost + frame[5]
                    outer[5] = total if outer[5] is None else min(outer[5], total)
        bound = needed[0, ""]


def apply_edits(turns: list[tuple[str, str]], edits: str) -> list[tuple[str, str]]:
    """The conversation after the edits, given by their initials."""
    done, rest, last = [], iter(turns), ""
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(rest)
        if edit == "D":
            continue
        last = role[0] if edit == "K" else FOLLOWING[last][-1]
        done.append((role if edit == "K" else NAMES[last], text))
    return done


def repair(numbers: list[int | None], turns: list[tuple[str, str]]) -> dict:
    """Faults, cheapest edits and repaired turns of one conversation."""
    known = {n for n in numbers if n is not None}
    initials, faults = [role[:1] for role, _ in turns], turn_faults(turns)
    cost, audit = cheapest_edits(initials, faults)
    return {
        "gaps": max(known) - min(known) + 1 - len(known) if known else 0,
        **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        "cost": cost,
        "audit": audit,
        "repaired": [{"role": role, "text": text} for role, text in apply_edits(turns, audit)],
    }


def repair_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per `conv_id` of `conversations` with its faults, edits and repaired turns.

    `turns` has conv_id, turn, role and text.  Turns are taken by number,
    null first, then by role and text.  Null roles and texts count as empty.  A
    conversation without turns, which only `conversations` names, gets zeros and no edits; a null id is a conversation
    too.  Other columns are not read.

    The turns of a partition arrive in order, so a task holds one conversation
    at a time.
    """
    key = turns.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {key}, {', '.join(f'{c} long' for c in COUNTS)}, audit string, repaired array<struct<role:string,text:string>>"
    words = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    said = turns.select("conv_id", F.col("turn").cast("long"), *words, F.lit(True).alias("said"))
    named = conversations.select("conv_id", F.lit(False).alias("said")).distinct()

    def repaired(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(zip(*(column.to_pylist() for column in batch.columns)) for batch in batches)
        done, chars = [], 0
        for conversation, group in groupby(rows, itemgetter(0)):
            held = [row[1:4] for row in group if row[4]]
            done.append({"conv_id": conversation} | repair([n for n, *_ in held], [(role, text) for _, role, text in held]))
            chars += 100 + sum(len(text) for *_, text in held)
            if chars > BATCH_CHARS:
                yield pa.RecordBatch.from_pylist(done, arrow_schema)
                done, chars = [], 0
        if done:
            yield pa.RecordBatch.from_pylist(done, arrow_schema)

    texts = pa.struct([("role", pa.string()), ("text", pa.string())])
    arrow_schema = pa.schema(
        [("conv_id", pa.int32() if key == "int" else pa.string() if key == "string" else pa.int64())]
        + [(c, pa.int64()) for c in COUNTS] + [("audit", pa.string()), ("repaired", pa.list_(texts))]
    )
    order = ("conv_id", F.col("turn").asc_nulls_first(), "role", "text")
    together = said.unionByName(named, allowMissingColumns=True)
    return together.repartition("conv_id").sortWithinPartitions(*order).mapInArrow(repaired, schema)


def repair_digests(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The repair of every conversation, with a digest in place of the repaired turns."""
    lines = F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    return repair_conversations(turns, conversations).select(
        "conv_id", *COUNTS, "audit", F.sha2(F.array_join(lines, "\n"), 256).alias("repaired_sha256")
    )
