"""Format conversations for training with a declarative template, and read them back."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are marked, which of them are learned, and which may follow which.

    ``follows`` is a state machine: the state is the role of the turn before
    (None before the first), and it lists the roles allowed next.
    """

    opening: str = "### "
    after_role: str = ": "
    closing: str = "</turn>"
    labels: dict[str, str] = field(default_factory=lambda: {"system": "System", "user": "User", "assistant": "Assistant"})
    learned: tuple[str, ...] = ("assistant",)
    follows: dict[str | None, tuple[str, ...]] = field(
        default_factory=lambda: {None: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
    )

    def markers(self) -> list[str]:
        """Every string that means something in the output; the template must not hold a backslash."""
        return [self.opening, self.closing, self.after_role]

    def escaped(self, text: Column, markers: list[str]) -> Column:
        """A text in which no marker occurs: backslashes are doubled and one more breaks up each marker."""
        text = F.regexp_replace(text, r"\\", r"\\\\")
        for marker in markers:
            text = F.regexp_replace(text, f"(?<={re.escape(marker[0])})(?={re.escape(marker[1:])})", r"\\")
        return text


def unescaped(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate(), conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The training text of every conversation as segments, in order.

    Returns one row per segment: ``conversation``, ``turn_number`` (from 1),
    ``segment`` (1 the marker before a turn, 2 its text, 3 the marker after
    it), ``text``, ``loss`` (whether the model learns to write it) and
    ``in_order`` (whether the turn may follow the one before). The segments of
    a conversation, joined, are its training text, and ``read_back`` recovers
    the turns from it.

    Turns are ordered by ``turn``, then role and text. Repeated turns stay
    and are out of order wherever the template says so. Null roles and texts
    are empty ones; an unknown role is never in order and is marked by its name
    in quotes.
    """
    rows = turns.select(
        F.col(f"`{conversation}`").alias("conversation"), F.col(f"`{turn}`").alias("turn"),
        F.coalesce(F.col(f"`{role}`"), F.lit("")).alias("role"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"),
    )
    in_turn = Window.partitionBy("conversation").orderBy("turn", "role", "text")
    label = F.concat(F.lit('"'), template.escaped(F.col("role"), template.markers()))
    for name, shown in template.labels.items():
        label = F.when(F.col("role") == name, F.lit(shown)).otherwise(label)
    allowed = F.lit(False)
    for before, after in template.follows.items():
        state = F.col("before").isNull() if before is None else F.col("before").eqNullSafe(before)
        allowed = allowed | (state & F.col("role").isin(*after))

    def segment(nth: int, body: Column, loss: Column) -> Column:
        return F.struct(F.lit(nth).alias("segment"), body.alias("text"), loss.alias("loss"))

    segments = F.array(
        segment(1, F.concat(F.lit(template.opening), label, F.lit(template.after_role)), F.lit(False)),
        segment(2, template.escaped(F.col("text"), [template.opening, template.closing]), F.col("role").isin(*template.learned)),
        segment(3, F.lit(template.closing + "\n"), F.lit(False)),
    )
    numbered = rows.withColumns({"turn_number": F.row_number().over(in_turn), "before": F.lag("role").over(in_turn)})
    return numbered.select("conversation", "turn_number", allowed.alias("in_order"), F.inline(segments))


class Reader:
    """Reads one conversation's formatted text piece by piece and sums up what it holds."""

    def __init__(self, template: ChatTemplate):
        self.template, self.roles = template, {label: name for name, label in template.labels.items()}
        self.turns, self.learned = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.formatted_chars = self.misplaced = 0
        self.open = ""

    def add(self, text: str, loss: bool, in_order: bool) -> None:
        self.formatted_chars += len(text)
        if loss:
            plain = unescaped(text)
            self.loss_chars += len(plain)
            self.learned.update(plain.encode())
        self.open += text
        if self.open.endswith(self.template.closing + "\n"):
            self._turn(self.open.removesuffix(self.template.closing + "\n"))
            self.misplaced += not in_order
            self.open = ""

    def _turn(self, formatted: str) -> None:
        label, _, text = formatted.removeprefix(self.template.opening).partition(self.template.after_role)
        role = self.roles[label] if label in self.roles else unescaped(label[1:])
        self.turns.update(f"{role}\n{unescaped(text)}\n".encode())
        self.n_turns += 1

    def result(self) -> tuple:
        return self.n_turns, self.turns.hexdigest(), self.loss_chars, self.learned.hexdigest(), self.formatted_chars, self.misplaced


def read_back(segments: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """What each conversation's formatted text says, to check it against the source or another run.

    Returns ``conversation``, ``n_turns``, ``turns_sha256`` (role, line feed,
    text and line feed of every turn), ``loss_chars`` and ``loss_sha256`` (all
    text that is learned, as originally written), ``formatted_chars`` and
    ``n_misplaced`` (turns that may not follow the one before).
    Segments are read in order, one at a time, so a conversation may be of any
    length.
    """
    names = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "n_misplaced"]

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, reader = None, None
        for batch in batches:
            done = []
            for conversation, text, loss, in_order in zip(*(batch[c].to_pylist() for c in ("conversation", "text", "loss", "in_order")), strict=True):
                if reader is None or conversation != current:
                    if reader:
                        done.append((current, *reader.result()))
                    current, reader = conversation, Reader(template)
                reader.add(text, loss, in_order)
            yield as_batch(done, batch.schema.field("conversation").type)
            kind = batch.schema.field("conversation").type
        if reader:
            yield as_batch([(current, *reader.result())], kind)

    def as_batch(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True)) or [()] * 7
        types = [kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["conversation", *names])

    schema = StructType([segments.schema["conversation"], *(StructField(n, StringType() if "sha" in n else LongType()) for n in names)])
    ordered = segments.repartition("conversation").sortWithinPartitions("conversation", "turn_number", "segment")
    return ordered.select("conversation", "text", "loss", "in_order").mapInArrow(of_batches, schema)
