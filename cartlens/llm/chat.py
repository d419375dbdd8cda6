"""One chat format from records of many layouts.

The nested field paths of a JSON record are hashed to a fingerprint, and the
fingerprint selects a declarative mapping that turns the record into turns of
(role, text). The turns are then written with ``<|im_start|>`` and
``<|im_end|>`` marks, and each assistant text is marked for the training loss.
Control strings inside texts are escaped, which ``unescape`` undoes exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
TURNS = "array<struct<role string, text string>>"


@dataclass(frozen=True)
class ListLayout:
    """Turns stand in the array ``turns``, each with a role and a text field."""

    turns: str
    role: str
    text: str

    @property
    def shape(self) -> str:
        return f"OBJECT<{self.turns}:ARRAY<OBJECT<{','.join(sorted([self.role, self.text]))}>>>"

    def to_turns(self, record: Column) -> Column:
        rows = F.variant_get(record, f"$.{self.turns}", f"array<struct<{self.role} string, {self.text} string>>")
        return F.transform(rows, lambda t: F.struct(t[self.role].alias("role"), t[self.text].alias("text")))


@dataclass(frozen=True)
class FieldLayout:
    """Each turn is a field of its own: pairs of (role, field), in order."""

    fields: tuple[tuple[str, str], ...]

    @property
    def shape(self) -> str:
        return f"OBJECT<{','.join(sorted(f for _, f in self.fields))}>"

    def to_turns(self, record: Column) -> Column:
        return F.array(*(
            F.struct(F.lit(role).alias("role"), F.variant_get(record, f"$.{field}", "string").alias("text"))
            for role, field in self.fields
        ))


LAYOUTS = {
    "messages": ListLayout("messages", "role", "content"),
    "shared_turns": ListLayout("conversations", "from", "value"),
    "prompt": FieldLayout((("user", "prompt"), ("assistant", "response"))),
    "system_prompt": FieldLayout((("system", "system"), ("user", "prompt"), ("assistant", "response"))),
    "instruction": FieldLayout((("user", "instruction"), ("assistant", "output"))),
    "instruction_input": FieldLayout((("system", "instruction"), ("user", "input"), ("assistant", "output"))),
}


def fingerprint(record: Column) -> Column:
    """Hash of a variant's nested field paths. The types of the values don't
    count, so a NULL text has the fingerprint of any other text."""
    shape = F.regexp_replace(F.schema_of_variant(record), r": (?!OBJECT|ARRAY)[A-Z]+(\([0-9, ]*\))?", "")
    return F.xxhash64(F.regexp_replace(shape, r"(?<=[,:]) ", ""))


def canonical_turns(records: DataFrame, record: str = "record", layouts: dict = LAYOUTS) -> DataFrame:
    """``records`` with the name of their ``layout`` and their ``turns``.

    record: column with one JSON object a row. Where it is NULL or matches no
    layout, both new columns are NULL. A NULL role or text becomes empty.
    """
    parsed = records.withColumn("_record", F.parse_json(record)).withColumn("_print", fingerprint(F.col("_record")))
    name, turns = F.lit(None).cast("string"), F.lit(None).cast(TURNS)
    for label, layout in layouts.items():
        match = F.col("_print") == F.xxhash64(F.lit(layout.shape))
        name = F.when(match, label).otherwise(name)
        turns = F.when(match, layout.to_turns(F.col("_record"))).otherwise(turns)
    filled = F.transform(turns, lambda t: F.struct(
        F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text")))
    return parsed.withColumns({"layout": name, "turns": filled}).drop("_record", "_print")


def escape(text: Column) -> Column:
    """Put one more backslash between ``<`` and ``|``: no control string is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    """A role ends at the line's end, so its own line breaks are escaped too."""
    return escape(F.replace(F.replace(role, F.lit("~"), F.lit("~0")), F.lit("\n"), F.lit("~1")))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("~1"), F.lit("\n")), F.lit("~0"), F.lit("~"))


def format_chats(records: DataFrame, record: str = "record", layouts: dict = LAYOUTS) -> DataFrame:
    """``canonical_turns`` plus ``segments``, the formatted chat as pieces of
    (text, loss), and ``formatted``, the whole chat as one string.

    Only assistant texts carry the loss. No turns give an empty string.
    """
    def pieces(t: Column) -> Column:
        def piece(text: Column, loss: Column) -> Column:
            return F.struct(text.alias("text"), loss.alias("loss"))

        return F.array(
            piece(F.concat(F.lit(START), _escape_role(t["role"]), F.lit("\n")), F.lit(False)),
            piece(escape(t["text"]), t["role"] == "assistant"),
            piece(F.lit(END + "\n"), F.lit(False)),
        )

    chats = canonical_turns(records, record, layouts).withColumn("segments", F.flatten(F.transform("turns", pieces)))
    return chats.withColumn("formatted", F.array_join(F.col("segments.text"), ""))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted chat, as written."""
    def turn(block: Column) -> Column:
        role = F.substring_index(block, "\n", 1)
        text = F.substring(block, F.length(role) + 2, F.length(block) - F.length(role) - 1 - len(END) - 1)
        return F.struct(_unescape_role(role).alias("role"), unescape(text).alias("text"))

    blocks = F.split(formatted, r"<\|im_start\|>")
    return F.transform(F.slice(blocks, F.lit(2), F.size(blocks)), turn)


def read_loss(segments: Column) -> Column:
    """All text under the loss mask, unescaped, in order and without breaks."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def chat_digests(chats: DataFrame, key: str) -> DataFrame:
    """Counts and hashes of formatted chats, read back from the output, to
    compare it with its source."""
    turns, loss = read_turns(F.col("formatted")), read_loss(F.col("segments"))
    spoken = F.array_join(F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select(key, "formatted", turns.alias("_turns"), loss.alias("_loss")).select(
        key,
        F.size("_turns").cast("long").alias("n_turns"),
        F.sha2(spoken, 256).alias("turns_sha256"),
        F.length("_loss").cast("long").alias("loss_chars"),
        F.sha2("_loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
