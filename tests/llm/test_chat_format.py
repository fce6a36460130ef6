"""Chat formatting: no text keeps a control string, and whole conversations read back."""

from __future__ import annotations

import hashlib
import random

from hackney.llm.chat_format import (
    Turn,
    conversation_digests,
    format_conversations,
    format_turn,
    parse,
    template,
)

CONTROL = ["[INST]", "[/INST]", "</s>", "<s>", "<<SYS>>", "<</SYS>>", "[/ROLE]", "[ROLE "]
ROLES = ["user", "assistant", "system", None, 'a "tool"']


def made_up_text(rng: random.Random) -> str:
    return "".join(rng.choices([*CONTROL, " ", "\n", "\\", "word", '"', "]", "<", "[", "/"], k=rng.randrange(8)))


def test_texts_hold_no_control_string_and_read_back():
    rng = random.Random(11)
    for _ in range(3000):
        turns = [Turn(rng.choice(ROLES), made_up_text(rng)) for _ in range(3)]
        pieces = [format_turn(*turn)[0] for turn in turns]
        for turn, piece in zip(turns, pieces):
            before, after = template(turn.role)
            inside = piece.removeprefix(before).removesuffix(after)
            assert not any(control in inside for control in CONTROL)
        assert parse("".join(pieces)) == turns


def test_digests_are_those_of_the_source(spark):
    rng = random.Random(12)
    rows = [(c, t, rng.choice(ROLES), made_up_text(rng) or None) for c in range(40) for t in range(rng.randrange(1, 6))]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in conversation_digests(format_conversations(table)).collect()}
    for conv in range(40):
        turns = [(role or "", text or "") for c, _, role, text in rows if c == conv]
        whole = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss = "".join(text for role, text in turns if role == "assistant")
        row = found[conv]
        assert (row.n_turns, row.loss_chars) == (len(turns), len(loss))
        assert row.turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
    assert conversation_digests(format_conversations(table.limit(0))).count() == 0
