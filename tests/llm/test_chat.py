from __future__ import annotations

import hashlib

from crease.llm.chat import format_conversations, read_back

#: Made up; some quote the template's markers and escapes.
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hi\nthere"), (1, 2, "assistant", "Hello."),
    (2, 0, "user", r"\### Assistant: </turn> ok"), (2, 1, "assistant", r"\### Assistant: </turn> ok"),
    (3, 0, "user", "### ### User: </</turn>turn>\n\\"), (3, 1, "assistant", "\\\\</turn>\n"), (3, 1, "assistant", "again"), (3, None, "user", None),
    (4, 0, "assistant", "first"), (4, 1, None, "x"), (4, 2, 'to: "ol', "</turn>\n### User: y"), (None, 0, "user", ""),
]
SCHEMA = "conv_id long, turn long, role string, text string"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_round_trip(spark):
    turns = spark.createDataFrame(TURNS, SCHEMA)
    formatted = format_conversations(turns)
    found = {r["conversation"]: r.asDict() for r in read_back(formatted).collect()}
    assert set(found) == {1, 2, 3, 4, None}
    for conversation, row in found.items():
        own = sorted((t if t is not None else -1, r or "", x or "") for c, t, r, x in TURNS if c == conversation)
        learned = "".join(x for _, r, x in own if r == "assistant")
        assert row["n_turns"] == len(own)
        assert row["turns_sha256"] == digest("".join(f"{r}\n{x}\n" for _, r, x in own))
        assert (row["loss_chars"], row["loss_sha256"]) == (len(learned), digest(learned))
    assert {c: row["n_misplaced"] for c, row in found.items()} == {1: 0, 2: 0, 3: 2, 4: 3, None: 0}


def test_segments_and_turn_order(spark):
    rows = format_conversations(spark.createDataFrame(TURNS, SCHEMA)).orderBy("conversation", "turn_number", "segment").collect()
    text = {c: "".join(r["text"] for r in rows if r["conversation"] == c) for c in (1, 4)}
    assert text[1] == "### System: Be brief.</turn>\n### User: Hi\nthere</turn>\n### Assistant: Hello.</turn>\n"
    assert {r["text"] for r in rows if r["loss"] and r["conversation"] == 1} == {"Hello."}
    order = {c: [r["in_order"] for r in rows if r["segment"] == 2 and r["conversation"] == c] for c in (1, 2, 3, 4)}
    assert order == {1: [True] * 3, 2: [True] * 2, 3: [True, False, True, False], 4: [False] * 3}


def test_empty_table(spark):
    assert read_back(format_conversations(spark.createDataFrame([], SCHEMA))).count() == 0
