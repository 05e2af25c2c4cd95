r"""Chat turns as marked-up text that parses back to the same turns, with a mask over what the model shall learn.

The grammar of a turn, whose parts follow each other with nothing between:

    turn := "### " role ":" newline body newline "</turn>" newline

``### `` and ``</turn>`` are control strings where no backslash precedes them.
A turn is first rendered with its text as it stands. If the parser does not
give back the same role and text, the text is escaped: every control string
gets one more backslash than it had. Reading takes one away again, so texts
that already hold control strings, backslashes or both survive unchanged.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CONTROL = re.compile(r"(?<!\\)(?:### |</turn>)")
HELD_CONTROL = re.compile(r"(\\*(?:### |</turn>))")
ESCAPED_CONTROL = re.compile(r"\\(\\*(?:### |</turn>))")

FORMATTED = "struct<formatted: string, body_start: long, body_end: long>"
SUMMARY = ("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def escape(text: str) -> str:
    return HELD_CONTROL.sub(r"\\\1", text)


def unescape(text: str) -> str:
    return ESCAPED_CONTROL.sub(r"\1", text)


def escape_role(role: str) -> str:
    """Roles stand on one line: backslashes are doubled and line feeds spelled out; then control strings are escaped."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role), flags=re.DOTALL)


def parse_turn(rendered: str) -> tuple[str, str, int, int] | None:
    """Role, text, and where the body starts and ends; None unless ``rendered`` is exactly one turn."""
    marks = [(m.start(), m.group()) for m in CONTROL.finditer(rendered)]
    if [m for _, m in marks] != ["### ", "</turn>"] or marks[0][0] or marks[1][0] != len(rendered) - 8:
        return None
    role_end = rendered.find(":\n")
    start, end = role_end + 2, marks[1][0] - 1
    if role_end < 0 or end < start or rendered[end] != "\n" or rendered[-1] != "\n":
        return None
    return unescape_role(rendered[4:role_end]), unescape(rendered[start:end]), start, end


def render_turn(role: str, text: str) -> tuple[str, int, int]:
    """The turn's markup and where its body starts and ends, escaped only as far as reading it back needs."""
    for shown_role in (role, escape_role(role)):
        for body in (text, escape(text)):
            rendered = f"### {shown_role}:\n{body}\n</turn>\n"
            parsed = parse_turn(rendered)
            if parsed and parsed[:2] == (role, text):
                return rendered, *parsed[2:]
    raise ValueError(f"no reversible form for a turn of role {role!r}")


def format_turns(turns: DataFrame, role: str = "role", text: str = "text") -> DataFrame:
    """All rows and columns of ``turns`` plus the struct ``turn_markup``, which replaces a column of that name.

    It has the markup of this turn (``formatted``) and the code points from
    ``body_start`` to before ``body_end`` that hold its text. The markup of a
    conversation is that of its turns in order. NULL roles and texts are empty.
    """

    @F.arrow_udf(FORMATTED)
    def markup(roles: pa.Array, texts: pa.Array) -> pa.Array:
        made = [render_turn(r or "", t or "") for r, t in zip(roles.to_pylist(), texts.to_pylist())]
        columns = list(zip(*made)) or [(), (), ()]
        return pa.StructArray.from_arrays(
            [pa.array(columns[0], pa.string()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.int64())],
            ["formatted", "body_start", "body_end"])

    return turns.withColumn("turn_markup", markup(F.col(role), F.col(text)))


class _Reader:
    """Running digests of one conversation's turns, so that its length never matters."""

    def __init__(self) -> None:
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.formatted_chars = 0

    def add(self, formatted: str, learned: bool, start: int, end: int) -> None:
        role, text, *_ = parse_turn(formatted)
        self.turns.update(f"{role}\n{text}\n".encode())
        self.n_turns += 1
        self.formatted_chars += len(formatted)
        if learned:
            under_mask = unescape(formatted[start:end])
            self.loss.update(under_mask.encode())
            self.loss_chars += len(under_mask)

    def row(self) -> tuple:
        return self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.formatted_chars


def summarise_conversations(formatted: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                            role: str = "role", learned_role: str = "assistant") -> DataFrame:
    """One row for each conversation, read back from the markup that ``format_turns`` made.

    Columns: the conversation, n_turns, turns_sha256 (of each turn's role, line
    feed, text, line feed), loss_chars and loss_sha256 (of the learned role's
    texts, which the loss mask covers), formatted_chars. Turns are read by
    ``turn``, then by role and markup where it repeats; NULL turns come first,
    and rows without a conversation are one conversation.

    A conversation is read by one task, row by row in order, as its digests
    need; the task holds one Arrow batch, not the conversation.
    """
    ordered = formatted.select(
        F.col(conversation).alias("conversation"), F.col(turn).alias("turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"), "turn_markup.*",
    ).repartition("conversation").sortWithinPartitions("conversation", "turn", "role", "formatted")
    kind = ordered.schema["conversation"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, reader, schema = None, None, None
        for batch in batches:
            done = []
            schema = schema or pa.schema([
                batch.schema.field("conversation"), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
            for key, role, text, start, end in zip(*[
                    batch[c].to_pylist() for c in ("conversation", "role", "formatted", "body_start", "body_end")]):
                if reader is None or key != current:
                    if reader:
                        done.append((current, *reader.row()))
                    current, reader = key, _Reader()
                reader.add(text, role == learned_role, start, end)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), schema)], schema=schema)
        if reader:
            last = (current, *reader.row())
            yield pa.RecordBatch.from_arrays([pa.array([c], f.type) for c, f in zip(last, schema)], schema=schema)

    return ordered.mapInArrow(read, f"conversation {kind}, {SUMMARY}").withColumnRenamed("conversation", conversation)
