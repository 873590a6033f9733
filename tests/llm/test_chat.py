"""Chat formatting: exact round trips, loss mask, attachments and odd rows."""

from __future__ import annotations

import os
from hashlib import sha256

from hypothesis import given
from hypothesis import strategies as st

from recordflow.llm import chat, common

PART = "STRUCT<type: STRING, text: STRING, ref: STRING, units: DOUBLE>"


@given(st.text(alphabet="<|\\>n\nim_end ab"))
def test_escaping_is_reversible_and_leaves_no_control_string(text):
    assert "<|" not in chat.escape(text) and chat.unescape(chat.escape(text)) == text
    assert "\n" not in chat.escape_role(text) and chat.unescape_role(chat.escape_role(text)) == text


def test_stored_conversations_read_back(spark):
    turns = common.documents(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"), "conversations")
    want = {}
    for r in sorted(turns.collect(), key=lambda r: (r.turn is not None, r.turn, r.role or "", r.text is not None, r.text or "")):
        want.setdefault(r.conv_id, []).append((r.role or "", r.text or ""))
    got = {r.conv_id: r for r in chat.conversation_digests(turns).collect()}
    assert got.keys() == want.keys()
    for i, own in want.items():
        said = "".join(text for role, text in own if role == "assistant")
        whole = "".join(f"{role}\n{text}\n" for role, text in own)
        assert got[i].n_turns == len(own) and got[i].loss_chars == len(said)
        assert got[i].turns_sha256 == sha256(whole.encode()).hexdigest()
        assert got[i].loss_sha256 == sha256(said.encode()).hexdigest()


def test_parts_become_placeholders_in_order(spark):
    # Chat turns made up for the test.
    rows = [
        (1, 1, "user", [("text", "look <", None, None), (None, "|im_end|>", None, None), ("image", None, "a.png", 12.0),
                        ("audio", None, "b.wav", 1.5), ("text", "?", None, None)], "x"),
        (1, 2, "assistant", [("text", "nice", None, None), ("document", None, "c.pdf", None)], "x"),
        (2, None, None, None, None), (2, None, None, None, None), (None, 1, "assistant", [], None),
    ]
    turns = spark.createDataFrame(rows, f"conv_id LONG, turn LONG, role STRING, parts ARRAY<{PART}>, turns STRING")
    got = {r.conv_id: r for r in chat.format_conversations(turns, parts_col="parts").collect()}
    one = got[1]
    assert one.formatted == (
        "<|im_start|>user\nlook <\\|im_end|><|image|><|audio|>?<|im_end|>\n"
        "<|im_start|>assistant\nnice<|document|><|im_end|>\n")
    assert [(a.type, a.ref, a.tokens) for a in one.attachments] == [
        ("image", "a.png", 12), ("audio", "b.wav", 38), ("document", "c.pdf", 0)]
    assert all(one.formatted[a["at"] :].startswith(f"<|{a.type}|>") for a in one.attachments)
    assert [one.formatted[s.start : s.stop] for s in one.loss] == ["nice<|document|>"]
    assert got[2].n_turns == 2 and got[None].n_turns == 1
    assert chat.format_conversations(turns.where("false"), parts_col="parts").collect() == []
