"""Formatting conversations for supervised training, by prefix-target expansion.

Every assistant turn becomes an example of its own, with all turns before it as context and only
that reply under the loss mask. All of it is built-in SQL functions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    explode,
    greatest,
    instr,
    length,
    lit,
    replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
)

_ESCAPE = "\\"
_EXAMPLES_PER_TASK = 32


@dataclass(frozen=True)
class ChatTemplate:
    r"""A turn reads ``{opening} {role}: {text}{closing}`` and ends its line.

    Inside roles and texts, the backslash, the opening and the closing are written ``\0``, ``\1``
    and ``\2``, and a colon in a role is ``\3``. So no content can forge a turn, and all of it can
    be restored.
    """

    opening: str = "###"
    closing: str = "</turn>"

    def __post_init__(self):
        marks = self.opening + self.closing
        if (
            not self.opening
            or not self.closing
            or set(marks) & set(f"{_ESCAPE}0123: \n")
        ):
            raise ValueError(
                "marks must be free of backslashes, colons, blanks and the digits 0-3"
            )

    def render(self, role: Column, text: Column) -> Column:
        """One turn."""
        return concat(
            self.header(role), _escape(text, self._in_texts), lit(self.footer)
        )

    def header(self, role: Column) -> Column:
        """What stands before a turn's text."""
        return concat(lit(f"{self.opening} "), _escape(role, self._in_roles), lit(": "))

    @property
    def footer(self) -> str:
        """What stands after a turn's text."""
        return f"{self.closing}\n"

    def unescape(self, text: Column) -> Column:
        """The original of a turn's text."""
        return _unescape(text, self._in_texts)

    def parse(self, formatted: Column) -> Column:
        """The original ``role`` and ``text`` of each turn in a formatted example."""

        def turn(piece: Column) -> Column:
            colon = instr(piece, ":")
            role_start = len(self.opening) + 2
            role = _unescape(
                substring(piece, role_start, colon - role_start), self._in_roles
            )
            text = self.unescape(substr(piece, colon + 2))
            return struct(role.alias("role"), text.alias("text"))

        pieces = split(formatted, rf"\Q{self.footer}\E")
        return transform(array_remove(pieces, ""), turn)

    @property
    def _in_texts(self) -> tuple[str, ...]:
        return _ESCAPE, self.opening, self.closing

    @property
    def _in_roles(self) -> tuple[str, ...]:
        return *self._in_texts, ":"


def expand_replies(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
    keep_unanswered: bool = False,
) -> DataFrame:
    """One training example per reply, from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``n_turns`` (in this example), ``is_whole`` (it holds all turns),
    ``formatted``, and the loss mask from ``loss_start`` to ``loss_end`` (code points from 0, end
    excluded). With ``keep_unanswered``, a conversation that does not end in a reply also gives one
    whole example with an empty mask, so that no turn is lost.

    A null role or text is empty. Turns go by ``turn``, nulls last, then by role and text. Repeated
    rows are repeated turns, and rows without a ``conv_id`` are one conversation. Other columns are
    ignored, and no rows give no rows. Nothing is truncated, so a conversation must fit in a row.
    Its examples grow with the square of its length, and those of a long one are made by many tasks.
    """
    role, text = (
        coalesce(col(name).cast("string"), lit("")) for name in ("role", "text")
    )
    turn = struct(
        col("turn").isNull().alias("is_unnumbered"),
        "turn",
        role.alias("role"),
        template.render(role, text).alias("rendered"),
    )
    conversations = turns.groupBy("conv_id").agg(
        sort_array(collect_list(turn)).alias("turns")
    )

    def ends_example(count: Column) -> Column:
        is_reply = element_at("turns", count)["role"] == trained_role
        return is_reply | (lit(keep_unanswered) & (count == size("turns")))

    planned = conversations.select(
        "conv_id",
        "turns",
        F.filter(sequence(lit(1), size("turns")), ends_example).alias("ends"),
    )
    is_long = size("turns") > 2 * _EXAMPLES_PER_TASK
    shares = transform(
        sequence(lit(1), greatest(size("ends"), lit(1)), lit(_EXAMPLES_PER_TASK)),
        lambda first: F.slice("ends", first, _EXAMPLES_PER_TASK),
    )
    dealt = planned.filter(is_long).withColumn("ends", explode(shares))
    work = planned.filter(~is_long).unionByName(dealt.repartition("conv_id", "ends"))

    examples = work.select("conv_id", "turns", explode("ends").alias("n_turns")).select(
        "conv_id",
        "n_turns",
        (col("n_turns") == size("turns")).alias("is_whole"),
        concat_ws("", F.slice("turns.rendered", 1, col("n_turns"))).alias("formatted"),
        element_at("turns", col("n_turns")).alias("last"),
    )
    frame = length(template.header(col("last.role"))) + len(template.footer)
    trained = when(col("last.role") == trained_role, length("last.rendered") - frame)
    loss_end = length("formatted") - len(template.footer)
    mask = {"loss_start": loss_end - trained.otherwise(0), "loss_end": loss_end}
    return examples.withColumns(mask).drop("last")


def read_back(
    examples: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Per conversation, what its examples really hold; for auditing a formatted data set.

    ``n_turns`` and ``turns_sha256`` (of role, line feed, text, line feed per turn) are parsed from
    the whole example, and null if there is none. ``loss_chars`` and ``loss_sha256`` cover the
    unescaped text under all masks, in order. ``formatted_chars`` sums up the ``n_examples``.
    """
    start = col("loss_start")
    end = col("loss_end")
    parsed = examples.select(
        "conv_id",
        "n_turns",
        length("formatted").alias("chars"),
        when(col("is_whole"), template.parse(col("formatted"))).alias("turns"),
        template.unescape(substring("formatted", start + 1, end - start)).alias(
            "trained"
        ),
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    replies = sort_array(collect_list(struct("n_turns", "trained")))["trained"]
    totals = parsed.groupBy("conv_id").agg(
        F.max(array_size("turns")).cast("long").alias("n_turns"),
        F.max(sha2(array_join(lines, ""), 256)).alias("turns_sha256"),
        concat_ws("", replies).alias("trained"),
        F.sum("chars").alias("formatted_chars"),
        F.count("*").alias("n_examples"),
    )
    return totals.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )


def _escape(text: Column, controls: Sequence[str]) -> Column:
    for code, control in enumerate(controls):
        text = replace(text, lit(control), lit(f"{_ESCAPE}{code}"))
    return text


def _unescape(text: Column, controls: Sequence[str]) -> Column:
    for code, control in reversed(list(enumerate(controls))):
        text = replace(text, lit(f"{_ESCAPE}{code}"), lit(control))
    return text
