import hashlib
import random
import re
from functools import lru_cache

from tidewater.llm import conversations

RIGHT = {"": "u", "s": "u", "u": "a", "a": "u"}


def brute(turns):
    """Faults and cheapest edits of turns in order, by trying all ways from each turn on."""
    seen, rows = set(), []
    for role, text in turns:
        blank = not re.search(r"[^\x20\x09-\x0D]", text)
        fault = "blank" if blank else "duplicate" if (role, text) in seen else "truncated" if not re.search(r"[.!?][\x20\x09-\x0D]*\Z", text) else ""
        seen.add((role, text))
        rows.append((role, text, fault))

    @lru_cache(None)
    def cheapest(i, state, inserted):
        found = []
        if i == len(rows) and state in ("", "a"):
            found.append((0, "", ()))
        if inserted < 2:
            cost, edits, kept = cheapest(i, RIGHT[state], inserted + 1)
            found.append((cost + 3, "I" + edits, ({"u": "user:", "a": "assistant:"}[RIGHT[state]], *kept)))
        if i < len(rows):
            role, text, fault = rows[i]
            ways = [("D", state, 4, None)]
            if fault not in ("blank", "duplicate"):
                more = 3 * (fault == "truncated")
                ways.append(("R", RIGHT[state], 3 + more, {"u": "user:", "a": "assistant:"}[RIGHT[state]] + text))
                if role[:1] == RIGHT[state] or role[:1] == "s" and state == "":
                    ways.append(("K", role[:1], more, f"{role}:{text}"))
            for letter, to, price, shown in ways:
                cost, edits, kept = cheapest(i + 1, to, 0)
                found.append((cost + price, letter + edits, kept if shown is None else (shown, *kept)))
        return min(found, default=(10 ** 9, "", ()))

    cost, audit, kept = cheapest(0, "", 0)
    initials = [role[:1] for role, _ in turns]
    faults = [fault for _, _, fault in rows]
    return (*(faults.count(kind) for kind in ("blank", "duplicate", "truncated")), sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            cost, audit, hashlib.sha256("\n".join(kept).encode()).hexdigest())


def made_up(rng):
    # Turns made up for the test, with all kinds of faults.
    return [(rng.choice(("user", "assistant", "user", "assistant", "system", "tool", "")), rng.choice(("Yes.", "no", " \n", "", "Why? ", "é!", "long" * 30 + ".", str(rng.random()) + ".")))
            for _ in range(rng.randint(1, 14))]


def test_equals_all_ways(spark, monkeypatch):
    monkeypatch.setattr(conversations, "BLOCK_TURNS", 5)  # so that ways are set down and walked back in blocks
    rng = random.Random(3)
    chats = {i: made_up(rng) for i in range(400)}
    rows = [(i, turn, role, text) for i, turns in chats.items() for turn, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    got = conversations.repair(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert len(got) == len(chats)
    for row in got:
        assert (row.blank, row.duplicate, row.truncated, row.illegal, row.cost, row.audit, row.repaired_sha256) == brute(chats[row.conv_id])


def test_gaps_and_odd_rows(spark):
    rows = [(1, None, "user", "Hi."), (1, 9, "assistant", "Yes."), (1, 4, None, "x."), (1, 4, None, "x."), (2, None, None, None), (None, 1, "user", "A?"), (None, 2, "assistant", "B.")]
    frame = spark.createDataFrame([(*row, 0) for row in rows], "conv_id long, turn int, role string, text string, id int")
    got = {row.conv_id: (row.turns, row.gaps, row.blank, row.duplicate, row.cost, row.audit) for row in conversations.repair(frame).collect()}
    assert got == {1: (4, 4, 0, 1, 8, "KDDK"), 2: (1, 0, 1, 0, 4, "D"), None: (2, 0, 0, 0, 0, "KK")}
    assert conversations.repair(frame.limit(0)).count() == 0
