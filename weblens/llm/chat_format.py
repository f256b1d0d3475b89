"""Chat formatting of turns made of typed parts.

A turn's content is a list of parts: text, image, audio or document.  A visitor
flattens them into one string with a placeholder for each attachment, in order,
and records what each placeholder stands for: its kind, address, place in the
string and the number of tokens it takes once a model expands it.

A formatted turn reads ``<|turn|>role``, a line break, the content and
``<|end|>``; a conversation is its formatted turns in order.  Control strings
that occur inside texts get a backslash after their first character (one more
if they have some already), so no text can open or close a turn and reading
gives back every text unchanged.

Conversations stay one row per turn and are read back as a sorted stream, so
the length of a conversation is not limited by a task's memory.

Defined results: a null role or text counts as empty; turns go by ``turn``
(nulls first), then role, then text; repeated rows are turns of their own; an
attachment of unknown size takes one token.  An empty table gives an empty
result.  Extra columns pass through; ``formatted`` and ``attachments`` are
replaced if the table has them.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARTS = "array<struct<kind:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>>"
RESULT = "struct<formatted:string,attachments:array<struct<kind:string,uri:string,at:int,tokens:bigint>>>"

#: Pixels along a patch's side, tokens a second of sound, tokens a page.
PATCH, SOUND, PAGE = 28, 25, 600

CONTROL = re.compile(r"([<\[])(\\*)(\|[a-z_]+\|>|/?s>|/?INST\])")
ESCAPED = re.compile(r"([<\[])\\(\\*)(\|[a-z_]+\|>|/?s>|/?INST\])")
TURN = re.compile(r"<\|turn\|>([^\n]*)\n(.*)<\|end\|>", re.DOTALL)


def escape(text: str) -> str:
    return CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text)


class Flattener:
    """Visits the parts of one turn."""

    def __init__(self) -> None:
        self.done, self.length, self.open_text, self.attachments = [], 0, "", []

    def visit(self, part: dict) -> None:
        getattr(self, f"visit_{part['kind'] or 'text'}")(part)

    def visit_text(self, part: dict) -> None:
        self.open_text += part["text"] or ""  # escaped with its neighbours, as a control string may span two parts

    def visit_image(self, part: dict) -> None:
        self.attach(part, math.ceil((part["width"] or 1) / PATCH) * math.ceil((part["height"] or 1) / PATCH))

    def visit_audio(self, part: dict) -> None:
        self.attach(part, math.ceil((part["seconds"] or 0) * SOUND))

    def visit_document(self, part: dict) -> None:
        self.attach(part, (part["pages"] or 0) * PAGE)

    def attach(self, part: dict, tokens: int) -> None:
        self.close_text()
        self.attachments.append({"kind": part["kind"], "uri": part["uri"], "at": self.length, "tokens": max(tokens, 1)})
        self.put(f"<|{part['kind']}|>")

    def close_text(self) -> None:
        self.put(escape(self.open_text))
        self.open_text = ""

    def put(self, text: str) -> None:
        self.done.append(text)
        self.length += len(text)


def format_turn(role: str | None, parts: list[dict]) -> dict:
    out = Flattener()
    out.put("<|turn|>" + escape((role or "").replace("\\", "\\\\").replace("\n", "\\n")) + "\n")
    for part in parts:
        out.visit(part)
    out.close_text()
    out.put("<|end|>")
    return {"formatted": "".join(out.done), "attachments": out.attachments}


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted turn; placeholders stay as they are."""
    role, text = TURN.fullmatch(formatted).groups()
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role)), unescape(text)


def format_turns(turns: DataFrame) -> DataFrame:
    """``turns`` (``conv_id, turn, role``, and ``parts`` or just ``text``) with
    ``formatted`` and ``attachments``."""
    if "parts" not in turns.columns:
        text = F.struct(F.lit("text").alias("kind"), F.col("text"), *[F.lit(None).alias(x) for x in ("uri", "width", "height", "seconds", "pages")])
        turns = turns.withColumn("parts", F.array(text).cast(PARTS))

    kind = T.StructType.fromDDL("x " + RESULT)["x"].dataType

    @F.arrow_udf(kind)
    def flatten(roles: pa.Array, parts: pa.Array) -> pa.Array:
        made = [format_turn(r, p or []) for r, p in zip(roles.to_pylist(), parts.to_pylist())]
        item = pa.struct([("kind", pa.string()), ("uri", pa.string()), ("at", pa.int32()), ("tokens", pa.int64())])
        return pa.array(made, pa.struct([("formatted", pa.string()), ("attachments", pa.list_(item))]))

    made = turns.withColumn("formatted", flatten("role", "parts"))
    return made.withColumns({"formatted": F.col("formatted.formatted"), "attachments": F.col("formatted.attachments")})


SUMMARY = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"


def _summaries(batches: Iterator[pa.RecordBatch], trained: str) -> Iterator[pa.RecordBatch]:
    names = [x.split()[0] for x in SUMMARY.split(", ")]
    current, rows, state = object(), [], None

    def close() -> None:
        if state:
            rows.append((current, state["turns"], state["all"].hexdigest(), state["loss"], state["loss_all"].hexdigest(), state["chars"]))

    def batch() -> pa.RecordBatch:
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names)

    for b in batches:
        for conv, formatted in zip(b["conv_id"].to_pylist(), b["formatted"].to_pylist()):
            if state is None or conv != current:
                close()
                current, state = conv, {"turns": 0, "all": hashlib.sha256(), "loss": 0, "loss_all": hashlib.sha256(), "chars": 0}
            role, text = read_turn(formatted)
            state["turns"] += 1
            state["chars"] += len(formatted)
            state["all"].update(f"{role}\n{text}\n".encode())
            if role == trained:
                state["loss"] += len(text)
                state["loss_all"].update(text.encode())
        yield batch()
        rows.clear()
    close()
    yield batch()


def conversation_summaries(formatted: DataFrame, trained: str = "assistant") -> DataFrame:
    """One row per conversation, read back from its formatted turns: digests of
    all turns and of the texts that a model is trained on (the loss mask: the
    contents of the ``trained`` role's turns)."""
    ordered = formatted.select("conv_id", "turn", "role", "text", "formatted").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "formatted").mapInArrow(lambda batches: _summaries(batches, trained), SUMMARY)
