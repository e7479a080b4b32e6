"""Format conversations as training text with a loss mask, and parse them back.

A turn is written as ``<|role|>``, a newline, its text and ``</s>``. To prevent markup injection,
control strings in the text are escaped with a backslash after their first character, and
backslashes are doubled. Dropping each backslash and keeping the next character restores the text
exactly.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.llm.batches import computed
from ebbtide.llm.corpus import text_or_empty

FORMATTED_TYPE = "struct<text: string, loss_spans: array<struct<start: int, end: int>>>"
_ESCAPE_PATTERN = r"(?s)\\(.)"


@dataclass(frozen=True)
class ChatTemplate:
    """Conversation markup, and the roles whose text contributes to the training loss.

    ``reserved`` lists additional control strings to escape. With ``learn_turn_end``, the loss also
    covers the end-of-turn marker for those roles, which teaches the model to stop.
    """

    opening: str = "<s>"
    role_start: str = "<|"
    role_end: str = "|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")
    learned_roles: tuple[str, ...] = ("assistant",)
    learn_turn_end: bool = False

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )
        for marker in (self.role_end, self.turn_end):
            if any(marker.endswith(marker[:size]) for size in range(1, len(marker))):
                raise ValueError(
                    f"{marker!r} ends as it begins, so the end of a text could hide it"
                )

    @property
    def controls(self) -> list[str]:
        markers = [self.role_start, self.role_end, self.turn_end, *self.reserved]
        return [self.opening, *markers] if self.opening else markers

    def render(self, conversations: pa.Array) -> pa.Array:
        control_pattern = re.compile(
            "(?s)(?=" + "|".join(map(re.escape, ["\\", *self.controls])) + ")."
        )

        def escape_controls(value: str | None) -> str:
            return control_pattern.sub(r"\g<0>\\", value or "")

        def format_turns(turns: list[dict] | None) -> dict:
            parts = [self.opening]
            spans = []
            length = len(self.opening)
            for turn in filter(None, turns or ()):
                header = (
                    f"{self.role_start}{escape_controls(turn['role'])}{self.role_end}\n"
                )
                parts.append(
                    f"{header}{escape_controls(turn['text'])}{self.turn_end}\n"
                )
                start = length + len(header)
                length = length + len(parts[-1])
                if turn["role"] in self.learned_roles:
                    masked_suffix = (
                        "\n" if self.learn_turn_end else self.turn_end + "\n"
                    )
                    spans.append({"start": start, "end": length - len(masked_suffix)})
            return {"text": "".join(parts), "loss_spans": spans}

        return pa.array(map(format_turns, conversations.to_pylist()))


def unescape(value: Column) -> Column:
    return F.regexp_replace(value, _ESCAPE_PATTERN, "$1")


def format_conversations(
    df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Replace ``turns``, an array of ``role`` and ``text``, with ``text`` and ``loss_spans``.

    Each turn with a role in ``learned_roles`` gets a zero-based, end-exclusive span in code points.

    Null roles and texts are treated as empty, and null turns are skipped. A conversation with no
    turns renders as just the opening marker. Text is never truncated and rows are not deduplicated.
    Other columns pass through, but any that shares an output column's name is overwritten.
    """
    result = computed(df.sparkSession, template.render, F.col("turns"), FORMATTED_TYPE)
    return df.withColumns({name: result[name] for name in ("text", "loss_spans")}).drop(
        "turns"
    )


def parse_conversations(
    df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted ``text`` into a ``turns`` column with the original roles and texts."""
    markers = template.role_start, template.role_end, template.turn_end
    pattern = "(?s){}(.*?){}\n(.*?){}\n".format(*map(re.escape, markers))
    roles, texts = (
        F.regexp_extract_all(text_or_empty(), F.lit(pattern), group) for group in (1, 2)
    )

    def build_turn(role: Column, text: Column) -> Column:
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return df.withColumn("turns", F.zip_with(roles, texts, build_turn))


def extract_loss_text() -> Column:
    """Concatenate and unescape the parts of formatted ``text`` covered by ``loss_spans``."""
    spans_expr = "transform(loss_spans, span -> substring(text, span.start + 1, span.end - span.start))"
    return unescape(F.array_join(F.expr(spans_expr), ""))


def audit_conversations(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute sizes and checksums from formatted text, for reconciliation with the source.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of every role and text, each on a line),
    ``loss_chars`` and ``loss_sha256`` (of ``extract_loss_text``), and ``formatted_chars``.
    """
    turns_expr = r"array_join(transform(turns, turn -> turn.role || '\n' || turn.text || '\n'), '')"
    return (
        parse_conversations(formatted_df, template)
        .withColumn("learned", extract_loss_text())
        .selectExpr(
            "conv_id",
            "BIGINT(size(turns)) AS n_turns",
            f"sha2({turns_expr}, 256) AS turns_sha256",
            "BIGINT(length(learned)) AS loss_chars",
            "sha2(learned, 256) AS loss_sha256",
            "BIGINT(length(text)) AS formatted_chars",
        )
    )
