"""Chat formatting: conversations with typed content parts as one training text each.

A turn's content is a list of parts: text, image, audio or document. A visitor flattens them
in order. Text is escaped so that it can't be taken for a control string; every attachment
leaves a placeholder, and its reference, its place and the tokens it expands to are recorded.
The loss mask covers what the assistant says.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import sha256

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"

# Tokens for each unit of an attachment: an image's patches, an audio's seconds, a document's pages.
TOKENS_PER_UNIT = {"image": 1.0, "audio": 25.0, "document": 600.0}

PARTS = "ARRAY<STRUCT<type: STRING, text: STRING, ref: STRING, units: DOUBLE>>"
FORMATTED = (
    "n_turns LONG, formatted STRING, loss ARRAY<STRUCT<start: LONG, stop: LONG>>, "
    "attachments ARRAY<STRUCT<type: STRING, ref: STRING, at: LONG, tokens: LONG>>"
)


def escape(text: str) -> str:
    """The text with a backslash put into each `<|`, so that no control string is left.

    Where backslashes already stand between the two signs one is added, so `unescape` gives
    back any text.
    """
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_role(role: str) -> str:
    """A role on one line: line breaks are written as `\\n`, backslashes doubled."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


@dataclass
class Formatter:
    """Visits the parts of a conversation in order and builds its text."""

    pieces: list[str] = field(default_factory=list)
    length: int = 0
    loss: list[dict] = field(default_factory=list)
    attachments: list[dict] = field(default_factory=list)

    def add(self, piece: str) -> None:
        self.pieces.append(piece)
        self.length += len(piece)

    def visit_turn(self, role: str, parts: list) -> None:
        self.add(f"{START}{escape_role(role)}\n")
        start = self.length
        for part in parts:
            kind = part["type"] or "text"
            if kind == "text":
                self.visit_text(part)
            elif kind in TOKENS_PER_UNIT:
                self.visit_attachment(kind, part)
            else:
                raise ValueError(f"unknown content part: {kind}")
        if role == "assistant":
            self.loss.append({"start": start, "stop": self.length})
        self.add(f"{END}\n")

    def visit_text(self, part: dict) -> None:
        self.add(escape(part["text"] or ""))

    def visit_attachment(self, kind: str, part: dict) -> None:
        tokens = math.ceil((part["units"] or 0) * TOKENS_PER_UNIT[kind])
        self.attachments.append({"type": kind, "ref": part["ref"], "at": self.length, "tokens": tokens})
        self.add(f"<|{kind}|>")


def join_texts(parts: list) -> list:
    """The parts with neighbouring texts made one, so that they are escaped as they will stand."""
    out: list = []
    for part in parts:
        if out and (part["type"] or "text") == "text" == (out[-1]["type"] or "text"):
            out[-1] = {"type": "text", "text": (out[-1]["text"] or "") + (part["text"] or "")}
        else:
            out.append(part)
    return out


def read_back(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted text: role and text, placeholders of attachments left in."""
    turns = re.findall(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", formatted, re.DOTALL)
    return [(unescape_role(role), unescape(text)) for role, text in turns]


def format_conversations(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
    parts_col: str | None = None,
) -> DataFrame:
    """One row per conversation: its id, `n_turns`, `formatted`, `loss` and `attachments`.

    `loss` lists the spans (in code points of `formatted`) that the assistant says;
    `attachments` lists type, reference, place of the placeholder and expanded tokens. Content
    is read from `parts_col` (an array of type, text, ref and units) or, without it, from
    `text_col`. Turns are in order of `turn_col`, ties by role and content; repeated rows are
    turns of their own. Null texts and roles count as empty; turns without an id make one
    conversation. Other columns are not read. An empty table gives an empty result.

    A conversation becomes one text, so its turns meet in one task.
    """
    if parts_col:
        parts = F.coalesce(F.col(parts_col), F.array()).cast(PARTS)
    else:
        parts = F.array(F.struct(
            F.lit("text").alias("type"), F.col(text_col).alias("text"), F.lit(None).cast("string").alias("ref"),
            F.lit(None).cast("double").alias("units"))).cast(PARTS)
    turn = F.struct(F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"), parts.alias("parts"))
    grouped = turns.groupBy(F.col(id_col).alias("id")).agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    @F.pandas_udf(FORMATTED)
    def build(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for own in batch:
                out = Formatter()
                for t in own:
                    out.visit_turn(t["role"], join_texts(list(t["parts"])))
                rows.append((len(own), "".join(out.pieces), out.loss, out.attachments))
            yield pd.DataFrame(rows, columns=["n_turns", "formatted", "loss", "attachments"])

    return grouped.select(F.col("id").alias(id_col), build("turns").alias("built")).select(id_col, "built.*")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Digests of each formatted conversation, read back from the formatted text.

    `turns_sha256` covers role, line break, text and line break of every turn; `loss_chars` and
    `loss_sha256` cover the text under the loss mask; `formatted_chars` is the text's length.
    """

    @F.pandas_udf("n_turns LONG, turns_sha256 STRING, loss_chars LONG, loss_sha256 STRING, formatted_chars LONG")
    def digest(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for formatted, loss in batches:
            rows = []
            for text, spans in zip(formatted, loss, strict=True):
                own = read_back(text)
                said = "".join(unescape(text[s["start"] : s["stop"]]) for s in spans)
                whole = "".join(f"{role}\n{content}\n" for role, content in own)
                rows.append((len(own), sha256(whole.encode()).hexdigest(), len(said), sha256(said.encode()).hexdigest(), len(text)))
            yield pd.DataFrame(
                rows, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    formatted = format_conversations(turns)
    return formatted.select("conv_id", digest("formatted", "loss").alias("read")).select("conv_id", "read.*")
