"""Repairs against all possible ones. The turns are made up for the tests."""

import hashlib
import itertools
import random
import re

from tablelens.llm import conversations
from tablelens.llm.conversations import conversation_repairs, repaired_turns, search

GOOD = re.compile("(s?(ua)+)?")
START = {"": (0, "")}


def cheapest(turns):
    """Try every edit of every turn, with every useful insertion around it."""
    gaps = ["", "u", "a", "ua", "au"]
    edits = []
    for role, fault in turns:
        must_go, more = fault in ("blank", "duplicate"), 3 if fault else 0
        stay = [] if must_go else [("K", role, more), ("R", "u", 3 + more), ("R", "a", 3 + more)]
        edits.append([("D", "", 4), *stay])
    found = []
    for chosen in itertools.product(*edits):
        for added in itertools.product(gaps, repeat=len(turns) + 1):
            roles = added[0] + "".join(c[1] + a for c, a in zip(chosen, added[1:]))
            if GOOD.fullmatch(roles):
                audit = "I" * len(added[0]) + "".join(c[0] + "I" * len(a) for c, a in zip(chosen, added[1:]))
                found.append((sum(c[2] for c in chosen) + 3 * audit.count("I"), audit))
    return min(found)


def some_turns(pick, n):
    return [(pick.choice("suuaat"), pick.choice(["", "", "", "blank", "duplicate", "truncated"])) for _ in range(n)]


def test_search_finds_the_cheapest_repair():
    pick = random.Random(3)
    for _ in range(150):
        turns = some_turns(pick, pick.randint(0, 3))
        assert search(turns, START, last=True)["end"] == cheapest(turns), turns


def in_parts(turns, size):
    ways = START
    for at in range(0, len(turns), size):
        ways = search(turns[at : at + size], ways, last=False)
    return search([], ways, last=True)["end"]


def test_segments_change_nothing():
    pick = random.Random(4)
    for _ in range(40):
        turns = some_turns(pick, 30)
        assert in_parts(turns, 4) == search(turns, START, last=True)["end"]


def frame(spark, rows):
    schema = "cid long, nr long, role string, text string, id int, later string, digest string"
    return spark.createDataFrame([(*r, 9, "x", "y") for r in rows], schema)


def test_odd_rows(spark):
    rows = [
        (1, 0, "user", "Made up?"), (1, 1, "assistant", "Yes."),
        (2, None, "system", "Be kind."), (2, 3, "user", "Hi!"), (2, 3, "user", "Hi!"), (2, 7, "assistant", "and so"),
        (3, None, None, None), (None, 1, "user", "No id."), (4, 0, "user", "long. " * 200_000),
        (5, 1, "user", "Again."), (5, 2, "assistant", "Sure."), (5, 3, "user", "Again."), (5, 4, "assistant", "\x85"),
    ]
    got = {r["id"]: r for r in conversation_repairs(frame(spark, rows), "cid", "nr", "role", "text").collect()}
    short = {k: tuple(r)[1:8] for k, r in got.items()}
    assert short == {
        1: (0, 0, 0, 0, 0, 0, "KK"),
        2: (3, 0, 1, 1, 1, 7, "KKDK"),
        3: (0, 1, 0, 0, 0, 4, "D"),
        4: (0, 0, 0, 0, 0, 3, "KI"),
        5: (0, 0, 1, 1, 0, 8, "KKDD"),
        None: (0, 0, 0, 0, 0, 3, "KI"),
    }
    assert got[2]["repaired_sha256"] == hashlib.sha256(b"system:Be kind.\nuser:Hi!\nassistant:and so").hexdigest()
    assert got[3]["repaired_sha256"] == hashlib.sha256(b"").hexdigest()
    turns = repaired_turns(frame(spark, rows), "cid", "nr", "role", "text").where("id = 4 or id is null").orderBy("id", "place").collect()
    assert [(r["place"], r["edit"], r["role"], r["text"][:6]) for r in turns] == [
        (0, "K", "user", "No id."), (1, "I", "assistant", ""), (0, "K", "user", "long. "), (1, "I", "assistant", ""),
    ]
    assert conversation_repairs(frame(spark, rows).where("false"), "cid", "nr", "role", "text").count() == 0


def test_one_very_long_conversation(spark):
    pick = random.Random(5)
    rows = [(7, i, pick.choice(["user", "assistant"]), pick.choice(["a.", "b.", f"turn {i}.", f"turn {i}"])) for i in range(3000)]
    (got,) = conversation_repairs(frame(spark, rows), "cid", "nr", "role", "text").collect()
    seen, turns = set(), []
    for _, _, role, text in rows:
        turns.append((role[0], conversations.fault_of(text, (role, text) in seen)))
        seen.add((role, text))
    assert (got["cost"], got["audit"]) == in_parts(turns, 7)
