"""Chat conversations as one text for training, and back.

A turn's content is a list of typed parts: text, or an attached image, sound
or document. One visitor per kind turns a part into a piece of the formatted
text: texts are escaped, attachments leave a placeholder. The n-th
placeholder of a conversation stands for its n-th attachment, which keeps the
reference and the number of tokens that the placeholder takes once expanded.

The formatted text is a list of segments, each wholly inside or outside the
loss. Control strings mark the turns::

    <|im_start|>user
    What does this show? <|image|><|im_end|>

A text never holds a control string: a backslash goes behind each ``<`` that
a bar, a backslash or the part's end follows, and ``unescape`` takes it away.
All of this runs as DataFrame expressions with one shuffle, by conversation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
PARTS = "array<struct<kind:string,text:string,reference:string,units:bigint>>"

# Tokens that one unit of an attachment expands to: an image's patch, a second of sound, a document's page.
TOKENS_PER_UNIT = {"image": 1, "audio": 25, "document": 500}


def escape(text: Column) -> Column:
    """The text without control strings; ``unescape`` reverses it, also after texts were joined."""
    return F.regexp_replace(text, r"<(?=[\\|]|\z)", r"<\\")


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<\\"), F.lit("<"))


def _role_code(role: Column) -> Column:
    """A role on one line: percent signs, line feeds and ``<`` as percent codes."""
    return F.replace(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")), F.lit("<"), F.lit("%3C"))


def _role_of(code: Column) -> Column:
    return F.replace(F.replace(F.replace(code, F.lit("%3C"), F.lit("<")), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def text_parts(text: Column) -> Column:
    """The parts of a turn that is only text."""
    part = F.struct(F.lit("text").alias("kind"), text.alias("text"), F.lit(None).alias("reference"), F.lit(None).alias("units"))
    return F.array(part).cast(PARTS)


def _segment(text: Column, loss: Column) -> Column:
    return F.struct(text.alias("text"), loss.alias("loss"))


def _visit_text(part: Column, learnt: Column) -> Column:
    return _segment(escape(F.coalesce(part["text"], F.lit(""))), learnt)


def _visit_attachment(kind: str) -> Callable[[Column, Column], Column]:
    return lambda part, learnt: _segment(F.lit(f"<|{kind}|>"), F.lit(False))


VISITORS = {kind: _visit_attachment(kind) for kind in TOKENS_PER_UNIT}


def _visit(part: Column, learnt: Column) -> Column:
    """The segment that a part's visitor makes; a part of any other kind is read as text."""
    made = _visit_text(part, learnt)
    for kind, visitor in VISITORS.items():
        made = F.when(part["kind"] == kind, visitor(part, learnt)).otherwise(made)
    return made


def _attachments(parts: Column, tokens_per_unit: dict[str, int]) -> Column:
    """(kind, reference, tokens) of a turn's attachments in order; one without units takes one."""
    rates = F.create_map(*[F.lit(x) for pair in tokens_per_unit.items() for x in pair])
    tokens = lambda part: (F.coalesce(part["units"], F.lit(1)) * rates[part["kind"]]).cast("bigint")
    return F.transform(
        F.filter(parts, lambda part: part["kind"].isin(list(VISITORS))),
        lambda part: F.struct(part["kind"].alias("kind"), part["reference"].alias("reference"), tokens(part).alias("tokens")),
    )


def format_conversations(
    turns: DataFrame, learnt_role: str = "assistant", tokens_per_unit: dict[str, int] = TOKENS_PER_UNIT
) -> DataFrame:
    """One row per conversation from ``turns`` (conv_id, turn, role, parts).

    Returns conv_id, segments (text, loss), attachments (kind, reference,
    tokens) and attachment_tokens, their sum. Turns follow ``turn``, missing
    ones first; ties go by role, then content, and repeated rows all stay. A
    null role or text is empty, null parts are none. The loss covers the
    texts of ``learnt_role``, without placeholders and control strings. Other
    columns of ``turns`` are left out; no turns give no rows. A conversation
    becomes one row, so it has to fit in a task's memory.
    """
    role = F.coalesce("role", F.lit(""))
    parts = F.coalesce(F.col("parts"), F.array().cast(PARTS))
    content = F.transform(parts, lambda part: _visit(part, role == learnt_role))
    head = _segment(F.concat(F.lit(TURN_START), _role_code(role), F.lit("\n")), F.lit(False))
    segments = F.concat(F.array(head), content, F.array(_segment(F.lit(TURN_END), F.lit(False))))
    rows = turns.select(
        "conv_id",
        F.struct("turn", role.alias("role"), segments.alias("segments"), _attachments(parts, tokens_per_unit).alias("attachments")).alias("turn"),
    )
    gathered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return gathered.select(
        "conv_id", F.flatten("turns.segments").alias("segments"), F.flatten("turns.attachments").alias("attachments")
    ).withColumn("attachment_tokens", F.aggregate("attachments.tokens", F.lit(0).cast("bigint"), lambda total, n: total + n))


def formatted_text(segments: Column) -> Column:
    """The whole text of a conversation."""
    return F.array_join(segments["text"], "")


def learnt_text(segments: Column) -> Column:
    """All text under the loss, as it was before formatting."""
    return unescape(F.array_join(F.filter(segments, lambda s: s["loss"])["text"], ""))


def read_turns(text: Column) -> Column:
    """The turns of a formatted text, as (role, text); placeholders are left out of the texts."""
    ended = F.filter(F.split(text, r"<\|im_end\|>\n"), lambda turn: turn != "")
    placeholder = rf"<\|(?:{'|'.join(VISITORS)})\|>"

    def read(turn: Column) -> Column:
        head_and_content = F.split(turn, "\n", 2)
        role = _role_of(F.replace(head_and_content[0], F.lit(TURN_START), F.lit("")))
        return F.struct(role.alias("role"), unescape(F.regexp_replace(head_and_content[1], placeholder, "")).alias("text"))

    return F.transform(ended, read)
