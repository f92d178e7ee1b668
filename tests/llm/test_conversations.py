"""Conversation repair against trying all edits, on short conversations made up for the tests."""

import hashlib
import random
import re

import pytest

from tidemark.llm.conversations import repair_conversations, repair_reports

NAMES = {"u": "user", "a": "assistant"}


def all_repairs(turns):
    """Cost, edits, lines and initials of every repair with up to two insertions in a row."""
    found = [(0, "", [], "")]
    for turn in [*turns, None]:
        more = []
        for start in found:
            for n in range(3):
                cost, edits, lines, initials = start
                for _ in range(n):
                    said = "a" if initials.endswith("u") else "u"
                    cost, edits, lines, initials = cost + 5, edits + "I", [*lines, f"{NAMES[said]}:"], initials + said
                if turn is None:
                    more.append((cost, edits, lines, initials))
                    continue
                role, text, fault = turn
                more.append((cost + 2, edits + "D", lines, initials))
                if fault not in ("blank", "duplicate"):
                    price = cost + 5 * (fault == "truncated")
                    more.append((price, edits + "K", [*lines, f"{role}:{text}"], initials + (role[:1] or "?")))
                    more += [(price + 1, edits + "R", [*lines, f"{NAMES[x]}:{text}"], initials + x) for x in "ua"]
        found = [x for x in more if re.fullmatch("s?(ua)*u?", x[3])]
    return [x for x in found if re.fullmatch("(s?(ua)+)?", x[3])]


def faults_of(turns):
    """The turns in order, each with its first fault."""
    out, seen = [], set()
    for _, role, text in turns:
        said = re.sub(r"[\x20\x09-\x0D]", "", text)
        fault = ("blank" if not said else "duplicate" if (role, text) in seen
                 else None if said[-1] in ".!?" else "truncated")
        seen.add((role, text))
        out.append((role, text, fault))
    return out


def make_conversations():
    r = random.Random(3)
    roles = ["user", "assistant", "system", "user", "assistant", "tool", "", "ünknown"]
    texts = ["Hello.", "Yes?", "cut off", " \t\n", "", "Fine! \n", "é", "A. b"]
    rows = {}
    for conv in range(250):
        turn = r.randint(-2, 2)
        for _ in range(r.randint(1, 5)):
            rows.setdefault(conv, []).append((turn, r.choice(roles), r.choice(texts)))
            turn += r.choice([0, 1, 1, 1, 3])
    rows[None] = [(None, "user", "No number."), (4, "user", "Two."), (7, "assistant", "Three.")]
    return {k: sorted(v, key=lambda x: (x[0] is not None, x[0] or 0, *x[1:])) for k, v in rows.items()}


@pytest.mark.parametrize("spill_bytes", [1 << 20, 150])  # the second writes turns to files
def test_repairs_are_the_cheapest(spark, spill_bytes):
    conversations = make_conversations()
    rows = [(k, *turn, "x", 1) for k, turns in conversations.items() for turn in turns]
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, key string, fault int")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)  # conversations go on in other batches
    try:
        got = {r.conv_id: r for r in repair_reports(df, spill_bytes=spill_bytes).collect()}
        said = {}
        for r in sorted(repair_conversations(df, spill_bytes=spill_bytes).collect(), key=lambda r: r.place):
            said.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert set(got) == set(conversations)
    for k, turns in conversations.items():
        marked = faults_of(turns)
        cost, audit, lines, _ = min(all_repairs(marked), key=lambda x: x[:2])
        numbers = {t for t, _, _ in turns if t is not None}
        initials = [role[:1] for role, _, _ in marked]
        want = {"gaps": max(numbers) - min(numbers) + 1 - len(numbers), "cost": cost, "audit": audit,
                "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False)),
                "repaired_sha256": hashlib.sha256("\n".join(lines).encode()).hexdigest()}
        want |= {f: sum(x[2] == f for x in marked) for f in ("blank", "duplicate", "truncated")}
        assert {name: got[k][name] for name in want} == want, turns
        assert said.get(k, []) == lines


def test_nulls_are_blanks_and_empty_tables_have_no_reports(spark):
    df = spark.createDataFrame([(1, None, None, None), (1, None, None, "Hi.")],
                               "conv_id int, turn long, role string, text string")
    got = repair_reports(df).first()
    assert (got.gaps, got.blank, got.illegal, got.cost, got.audit) == (0, 1, 1, 4, "DD")
    assert repair_reports(df.limit(0)).count() == repair_conversations(df.limit(0)).count() == 0
