"""Chat formatting with loss masks, for any template given as a function.

A template turns a list of turns into text; nothing else is known about it.
Each turn's span is found by rendering the turns before it, then the same turns
with it, and comparing the two outputs.  A template that changes earlier text
when a turn is added is detected the same way.  The turn's own text is located
by rendering two one-letter texts in its place: the outputs differ exactly
where the text begins.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
Template = Callable[[list[Turn], int], str]

# Strings that steer a chat model; inside a text they are broken up by a backslash.
CONTROL = re.compile(r"<(?=\||/?s>)|\[(?=/?INST\])")
MARKED_TURN = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*)<\|end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    """``text`` without control strings; :func:`unescape` gives it back."""
    return CONTROL.sub(lambda m: m[0] + "\\", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return re.sub(r"\\(\\?)", r"\1", text)


def marked(turns: list[Turn], first: int = 0) -> str:
    """The default template: every turn between markers, its role and text escaped."""
    return "".join(f"<|turn|>{escape(role)}<|text|>{escape(text)}<|end|>\n" for role, text in turns)


marked.turns_alone = True
# Turns that such a template is given again with each new one.
CONTEXT = 4


def _shared(a: str, b: str) -> int:
    """How many leading characters two texts share."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class Renderer:
    """Renders one conversation turn by turn.

    The template sees all turns so far.  Only if it treats each turn alone does
    it see the last ones, at most ``2 * context``, and the position of the first
    of them; a conversation of any length then takes steady time and memory.
    """

    def __init__(self, template: Template, context: int | None):
        self.template, self.context = template, context
        self.turns: list[Turn] = []
        self.first, self.before = 0, ""

    def add(self, role: str, text: str) -> tuple[str, int, int, bool]:
        """The text that this turn adds, where its own text lies in it, and whether earlier text changed."""
        if self.context and len(self.turns) >= 2 * self.context:
            self.first += self.context
            self.turns = self.turns[self.context:]
            self.before = self.template(self.turns, self.first)
        after = self.template([*self.turns, (role, text)], self.first)
        kept = after.startswith(self.before)
        start = len(self.before) if kept else _shared(self.before, after)
        a, b = (self.template([*self.turns, (role, x)], self.first) for x in "ab")
        at = _shared(a, b)
        begin, end = (at - start, len(after) - (len(a) - at - 1) - start) if a != b else (0, 0)
        self.turns.append((role, text))
        self.before = after
        return after[start:], begin, end, not kept


def format_conversations(turns: DataFrame, template: Template = marked, loss_role: str = "assistant") -> DataFrame:
    """One row per turn: ``conv_id, position, role, rendered, text_start, text_end, loss, rewrites_history``.

    A conversation's formatted text is its ``rendered`` pieces in order of
    ``position``; ``loss`` marks turns of ``loss_role``, whose own text lies
    from ``text_start`` to ``text_end`` of the piece (in characters).  Where
    ``rewrites_history`` is true, the template changed earlier pieces, and the
    conversation must be cut into samples there.

    Turns are ordered by ``turn``, nulls last, then role and text; repeated rows
    are turns of their own.  Null roles and texts count as empty; rows with a
    null ``conv_id`` form one conversation.  Conversations stream through a
    task turn by turn; the rows stay in order.

    The template is given every prefix of a conversation, so one that reads or
    rewrites any earlier turn is rendered rightly.  A template with the
    attribute ``turns_alone`` set promises to render each turn by itself, and is
    given only the last few.
    """
    context = CONTEXT if getattr(template, "turns_alone", False) else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, renderer, position = object(), None, 0
        for batch in batches:
            rows = []
            for conv, role, text in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                if conv != current:
                    current, renderer, position = conv, Renderer(template, context), 0
                rows.append((conv, position, role, *renderer.add(role, text), role == loss_role))
                position += 1
            names = ("conv_id", "position", "role", "rendered", "text_start", "text_end", "rewrites_history", "loss")
            columns = dict(zip(names, zip(*rows, strict=True), strict=True)) if rows else {}
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) for f in schema], schema=schema)

    schema = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("role", pa.string()), ("rendered", pa.string()),
                        ("text_start", pa.int64()), ("text_end", pa.int64()), ("loss", pa.bool_()), ("rewrites_history", pa.bool_())])
    own = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    ordered = own.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_last(), "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(
        run, "conv_id long, position long, role string, rendered string, text_start long, text_end long, loss boolean, rewrites_history boolean")


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of each conversation, parsed from text in the :func:`marked` template.

    ``(conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars,
    rewrites)``.  ``formatted`` must come straight from
    :func:`format_conversations`, whose row order it relies on.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done = []
            for conv, position, piece, start, end, loss, rewrites in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if position == 0:
                    if state:
                        done.append((current, state))
                    current, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0, 0]
                role, text = map(unescape, MARKED_TURN.fullmatch(piece).groups())
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
                if loss:
                    taught = unescape(piece[start:end])
                    state[2] += len(taught)
                    state[3].update(taught.encode())
                state[4] += len(piece)
                state[5] += rewrites
            if done:
                yield packed(done)
        if state:
            yield packed([(current, state)])

    def packed(done: list) -> pa.RecordBatch:
        rows = [(conv, n, turns.hexdigest(), chars, loss.hexdigest(), total, rewrites) for conv, (n, turns, chars, loss, total, rewrites) in done]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                        ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()), ("rewrites", pa.int64())])
    return formatted.select("conv_id", "position", "rendered", "text_start", "text_end", "loss", "rewrites_history").mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, rewrites long")
