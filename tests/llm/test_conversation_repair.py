"""Conversation repair against trying all edits; the chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
from collections import defaultdict

from postpulse.llm import conversation_repair
from postpulse.llm.conversation_repair import Endings, audit_conversations, conversation_digests, repair_conversations


def brute_audit(signature: str) -> tuple[int, str]:
    """The cheapest edits by searching all of them, cheapest and alphabetically first ones first."""
    heap, done = [(0, "", 0, "")], set()
    while True:
        cost, edits, at, last = heapq.heappop(heap)
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == len(signature) and last in ("", "a"):
            return cost, edits
        following = "a" if last == "u" else "u"
        heapq.heappush(heap, (cost + 5, edits + "I", at, following))
        if at < len(signature):
            letter = signature[at]
            extra = 5 * letter.isupper()
            heapq.heappush(heap, (cost + 2, edits + "D", at + 1, last))
            if letter != "x":
                heapq.heappush(heap, (cost + 1 + extra, edits + "R", at + 1, following))
                if letter.lower() == following or (letter.lower() == "s" and not last):
                    heapq.heappush(heap, (cost + extra, edits + "K", at + 1, letter.lower()))


def test_cheapest_edits_equal_a_search_of_all():
    rng, endings = random.Random(5), Endings()
    signatures = ["", "s", "su", "sua", "x", *("".join(rng.choices("suaoxUASO", k=rng.randrange(9))) for _ in range(500))]
    assert [endings.audit(s) for s in signatures] == [brute_audit(s) for s in signatures]
    nodes = len(endings)
    endings.audit(signatures[9])
    assert len(endings) == nodes  # an ending met before adds no node


def made_up_turns():
    rng = random.Random(8)
    rows = [(i, rng.choice([None, *range(8)]), rng.choice(["user", "assistant", "system", "tool", "", None]), rng.choice(["Yes.", "No!", "and then", "", " \n", None, "Why? "]))
            for i in range(60) for _ in range(rng.randrange(1, 9))]
    return rows + [(100, n, "user" if n % 2 == 0 else "assistant", f"Turn {n}.") for n in range(3000)] + [(101, 0, "user", "x" * 300_000)]


def test_findings_and_repaired_turns(spark, monkeypatch):
    monkeypatch.setattr(conversation_repair, "MAX_NODES", 50)
    rows = made_up_turns()
    turns = spark.createDataFrame([(*row, 1, "clash") for row in rows], "conv_id long, turn long, role string, text string, gaps int, audit string").repartition(3)
    audits = audit_conversations(turns)
    found = {r.conv_id: r for r in audits.collect()}
    repaired = repair_conversations(turns, audits)
    kept = defaultdict(list)
    for r in repaired.collect():
        kept[r.conv_id].append((r.position, r.role, r.text))
    digests = {r.conv_id: r.sha256 for r in conversation_digests(repaired).collect()}
    conversations = defaultdict(list)
    for row in rows:
        conversations[row[0]].append(row[1:])
    assert found.keys() == conversations.keys() and kept.keys() == digests.keys()
    for conv_id, own in conversations.items():
        # Turns of one number come in the order of their roles and of a hash of their texts.
        own.sort(key=lambda t: tuple((v is not None, v) for v in (t[0], t[1], None if t[2] is None else hashlib.md5(t[2].encode()).hexdigest())))
        seen, signature, faults = set(), "", []
        for _, role, text in own:
            ending = (text or "").strip()[-1:]
            faults.append("blank" if not ending else "duplicate" if (role, text) in seen else "truncated" if ending not in ".!?" else "")
            seen.add((role, text))
            letter = role[0] if role and role[0] in "sua" else "o"
            signature += "x" if faults[-1] in ("blank", "duplicate") else letter.upper() if faults[-1] else letter
        numbers = [turn for turn, _, _ in own if turn is not None]
        row = found[conv_id]
        assert (row.cost, row.audit) == brute_audit(signature)
        assert row.gaps == (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0)
        assert (row.blank, row.duplicate, row.truncated) == tuple(faults.count(f) for f in ("blank", "duplicate", "truncated"))
        assert row.illegal == sum((a[1] or "")[:1] + (b[1] or "")[:1] not in ("su", "ua", "au") for a, b in zip(own, own[1:]))
        after = sorted(kept[conv_id])
        assert [p for p, _, _ in after] == list(range(len(after)))
        roles = "".join(role[0] for _, role, _ in after).removeprefix("s")
        assert roles == "ua" * (len(roles) // 2)
        if after:
            assert digests[conv_id] == hashlib.sha256("\n".join(f"{role}:{text}" for _, role, text in after).encode()).hexdigest()
    assert [text for _, _, text in sorted(kept[100])] == [f"Turn {n}." for n in range(3000)]


def test_no_turns(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    audits = audit_conversations(turns)
    assert audits.isEmpty() and repair_conversations(turns, audits).isEmpty()
