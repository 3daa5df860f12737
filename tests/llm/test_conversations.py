"""Conversation repair against an exhaustive search."""

import random
from functools import cache
from hashlib import sha256

import pytest

from postsnap.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, audit int, place int"
FOLLOWERS = {"": "u", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant", "s": "system"}


def faults_of(rows):
    seen, faults = set(), []
    for role, text in rows:
        visible = text.strip(" \t\n\x0b\x0c\r")
        faults.append("b" if not visible else "d" if (role, text) in seen else "t" if visible[-1] not in ".!?" else "")
        seen.add((role, text))
    return faults


def best_by_search(rows):
    """Cost, edits and repaired messages of all ways to repair (role, text) pairs, the cheapest and then least first."""
    faults = faults_of(rows)

    @cache
    def best(i, last, inserted):
        ways = []
        if i == len(rows) and last in ("", "a"):
            ways.append((0, "", ()))
        follower = FOLLOWERS[last]
        if inserted < 3:
            cost, edits, out = best(i, follower, inserted + 1)
            ways.append((cost + 3, "I" + edits, ((NAMES[follower], ""), *out)))
        if i < len(rows):
            (role, text), fault = rows[i], faults[i]
            cost, edits, out = best(i + 1, last, 0)
            ways.append((cost + 4, "D" + edits, out))
            if fault not in ("b", "d"):
                extra = 3 * (fault == "t")
                cost, edits, out = best(i + 1, follower, 0)
                ways.append((cost + extra + 3, "R" + edits, ((NAMES[follower], text), *out)))
                if role[:1] == follower:
                    ways.append((cost + extra, "K" + edits, ((role, text), *out)))
                if role[:1] == "s" and last == "":
                    cost, edits, out = best(i + 1, "s", 0)
                    ways.append((cost + extra, "K" + edits, ((role, text), *out)))
        return min(ways, default=(10**9, "", ()))

    return best(0, "", 0)


def made_up_conversations(count, seed):
    """Rows invented for the test: any order of roles, blanks, repeats and cut texts, missing turns."""
    rnd = random.Random(seed)
    rows = []
    for conv_id in range(count):
        turns = sorted(rnd.sample(range(12), rnd.randint(1, 8)))
        for turn in turns:
            role = rnd.choice(["user", "assistant", "user", "assistant", "system", "tool", ""])
            text = rnd.choice(["Yes.", "No!", "Why?", f"It is {turn}.", f"It is {turn}", "", " \n", "Fine. \t"])
            rows.append((conv_id, turn if turn else None, role, text, 1, 2))
    return rows


@pytest.mark.parametrize("hash_size", [conversations.HASH_SIZE, 2])  # the second lets most hashes collide
def test_cheapest_edits_match_a_search(hash_size, monkeypatch):
    monkeypatch.setattr(conversations, "HASH_SIZE", hash_size)
    rnd = random.Random(5)
    for _ in range(3000):
        rows = [(rnd.choice(["user", "assistant", "system", "tool"]), f"{i}" + rnd.choice(["", ".", "."])) for i in range(rnd.randint(0, 9))]
        found = conversations._cheapest_edits((role[:1], fault) for (role, _), fault in zip(rows, faults_of(rows), strict=True))
        assert found == best_by_search(rows)[:2]


def test_repair_matches_a_search(spark):
    rows = made_up_conversations(120, 6)
    rows += [(None, 1, "user", "Hello.", 1, 2), (None, 2, "assistant", None, 1, 2), (500, 3, None, "Hi.", 1, 2)]
    rows += [(501, i, ("user", "assistant")[i % 2], f"Line {i}.", 1, 2) for i in range(5000)]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(5)
    audits = conversations.audit(frame)
    found = {r.conv_id: r for r in audits.collect()}
    repaired = {}
    for r in sorted(conversations.repair(frame, audits).collect(), key=lambda r: r.place):
        repaired.setdefault(r.conv_id, []).append((r.role, r.text))
    digests = dict(map(tuple, conversations.conversation_digests(conversations.repair(frame, audits)).collect()))
    groups = {}
    for conv_id, turn, role, text, *_ in rows:
        groups.setdefault(conv_id, []).append((turn, role or "", text or ""))
    assert set(found) == set(groups)
    for conv_id, group in groups.items():
        group.sort(key=lambda m: (m[0] is not None, m[0]))
        messages, r = [m[1:] for m in group], found[conv_id]
        turns = {m[0] for m in group} - {None}
        assert r.gaps == (max(turns) - min(turns) + 1 - len(turns) if turns else 0)
        faults = faults_of(messages)
        assert (r.blank, r.duplicate, r.truncated) == tuple(faults.count(f) for f in "bdt")
        initials = [role[:1] for role, _ in messages]
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        if len(messages) < 100:
            cost, edits, out = best_by_search(tuple(messages))
            assert (r.cost, r.audit) == (cost, edits)
        else:
            out = messages
            assert (r.cost, set(r.audit)) == (0, {"K"})
        assert repaired.get(conv_id, []) == list(out)
        if out:
            assert digests[conv_id] == sha256("\n".join(f"{a}:{b}" for a, b in out).encode()).hexdigest()


def test_no_messages(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    audits = conversations.audit(nothing)
    assert audits.count() == 0 and conversations.conversation_digests(conversations.repair(nothing, audits)).count() == 0
