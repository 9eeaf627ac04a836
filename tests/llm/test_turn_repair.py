"""Repair of conversations against a search over all edits. All turns are made up."""

import hashlib
import itertools
import random

from ludus.llm import turn_repair

COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}
TURNS = "conv_id long, turn long, role string, text string"


def cheapest_by_trial(signs):
    """Try every edit of every turn, and every place for up to three inserted messages."""
    best = None
    for edits in itertools.product("KRD", repeat=len(signs)):
        if any(s[1] == "x" and e != "D" for s, e in zip(signs, edits)):
            continue
        cost = sum(COSTS[e] + (s[1] == "t" and e != "D") for s, e in zip(signs, edits))
        for n in range(4):
            for at in itertools.combinations_with_replacement(range(len(signs) + 1), n):
                text = "".join("I" * at.count(i) + e for i, e in enumerate([*edits, ""]))
                turns, roles, legal = iter(signs), "", True
                for edit in text:
                    sign = next(turns) if edit != "I" else None
                    if edit == "D":
                        continue
                    due = "u" if not roles or roles[-1] in "sa" else "a"
                    role = sign[0] if edit == "K" else due
                    legal &= role == due or role == "s" and not roles
                    roles += role
                if legal and roles != "s" and roles[-1:] in ("", "a"):
                    best = min(best or (cost + 2 * n, text), (cost + 2 * n, text))
    return best


def test_edits_are_the_cheapest_and_the_least():
    rng = random.Random(5)
    for _ in range(150):
        signs = [rng.choice("suua a"[:]) + rng.choice("  tx") for _ in range(rng.randint(0, 4))]
        cell = turn_repair.parse([turn_repair._leaf(s) for s in signs])
        assert turn_repair.cheapest(cell)[:2] == cheapest_by_trial(signs), signs


def test_spans_can_be_parsed_apart():
    rng = random.Random(6)
    leaves = [turn_repair._leaf(rng.choice("sua") + rng.choice("  tx")) for _ in range(50)]
    whole = turn_repair.cheapest(turn_repair.parse(leaves))
    for cut in (1, 17, 32):
        halves = [turn_repair.parse(leaves[:cut]), turn_repair.parse(leaves[cut:])]
        assert turn_repair.cheapest(turn_repair.parse(halves)) == whole


def test_faults_and_repaired_messages(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 4, "user", "Hi."), (1, 5, "assistant", "Hello"),
        (2, 0, "assistant", "Yes."), (2, None, None, None), (3, 0, "user", " "), (None, 0, "user", "Lost."),
    ]
    repair = turn_repair.repair_conversations(spark.createDataFrame(rows, TURNS))
    got = {r["conv_id"]: tuple(r)[1:] for r in repair.conversations.select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "edits").collect()}
    assert got == {1: (2, 0, 1, 1, 1, 4, "KKDK"), 2: (0, 1, 0, 0, 1, 5, "DIK"), 3: (0, 1, 0, 0, 0, 3, "D")}
    lines = [(r["conv_id"], r["edit"], r["role"], r["text"]) for r in repair.messages.orderBy("conv_id", "place", "step").collect()]
    assert lines[4:] == [(2, "D", "", ""), (2, "I", "user", ""), (2, "K", "assistant", "Yes."), (3, "D", "user", " ")]
    digests = {r["conv_id"]: r["sha256"] for r in turn_repair.conversation_digests(repair.messages).collect()}
    assert digests == {1: hashlib.sha256(b"system:Be kind.\nuser:Hi.\nassistant:Hello").hexdigest(),
                       2: hashlib.sha256(b"user:\nassistant:Yes.").hexdigest()}


def test_long_conversations_are_repaired_in_stretches(spark, monkeypatch):
    # 600 turns of which every fifth repeats an earlier one, in stretches of eight.
    rows = [(7, i, "ua"[i % 2].replace("u", "user").replace("a", "assistant"), f"Line {i - i % 5 and i}.") for i in range(600)]
    turns = spark.createDataFrame(rows, TURNS).withColumn("place_name", turn_repair.F.lit("extra column"))
    whole = turn_repair.repair_conversations(turns)
    expected = (whole.conversations.drop("place").collect(), turn_repair.conversation_digests(whole.messages).collect())
    monkeypatch.setattr(turn_repair, "STRETCH_BITS", 3)
    cut = turn_repair.repair_conversations(turns)
    assert (cut.conversations.collect(), turn_repair.conversation_digests(cut.messages).collect()) == expected


def test_no_conversations(spark):
    repair = turn_repair.repair_conversations(spark.createDataFrame([], TURNS))
    assert repair.conversations.count() == repair.messages.count() == turn_repair.conversation_digests(repair.messages).count() == 0
