"""Format conversations for training with a compiled chat template, and parse the formatted text."""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial
from hashlib import sha256
from itertools import groupby
from operator import add, itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import map_partition_rows
from tallyhouse.llm.templates import TURN_FIELDS, RenderBuffer, compile_template
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordered import with_row_index
from tallyhouse.storage.scratch import materialize


@dataclass(frozen=True)
class ChatFormat:
    """A chat template, its constants, and the control strings to escape so that message text cannot inject them.

    Escaping doubles every backslash and inserts one after the first character of each control string.
    """

    template: str
    control_strings: tuple[str, ...]
    constants: dict[str, object] = field(default_factory=dict)

    def __post_init__(self):
        if any(len(control) < 2 or "\\" in control for control in self.control_strings):
            raise ValueError(
                "A control string has at least two characters, and no backslash."
            )

    def escaper(self):
        """Return a function that escapes backslashes and this format's control strings."""
        patterns = [
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.control_strings
        ]
        return partial(re.compile("|".join([r"\\", *patterns])).sub, r"\g<0>\\")


def unescape(text: str) -> str:
    """Reverse the escaping applied by ``ChatFormat.escaper``."""
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


INSTRUCT = ChatFormat(
    template="""{{ bos_token }}
        {%- for message in messages -%}
            {%- if message.role == 'user' -%} [INST]{{ message.content }}[/INST]
            {%- elif message.role == 'system' -%} [SYS]{{ message.content }}[/SYS]
            {%- elif message.role == 'assistant' -%}
                [REPLY]{% generation %}{{ message.content }}{% endgeneration %}{{ eos_token }}
            {%- else -%} [ROLE]{{ message.role }}[/ROLE]{{ message.content }}[/TURN]
            {%- endif -%}
        {%- endfor -%}
        {%- if add_generation_prompt %}[REPLY]{% endif %}""",
    control_strings=(
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "[SYS]",
        "[/SYS]",
        "[REPLY]",
        "[ROLE]",
        "[/ROLE]",
        "[/TURN]",
    ),
    constants={"bos_token": "<s>", "eos_token": "</s>"},
)

_INSTRUCT_ROLES = {"INST": "user", "SYS": "system", "REPLY": "assistant"}
_INSTRUCT_TURN = re.compile(
    r"(?s)\[(?:(INST|SYS|REPLY)|ROLE\](.*?)\[/ROLE)\](.*?)(?:\[/(?:INST|SYS|TURN)\]|</s>)"
)

_PARTS_SCHEMA = "conv_id long, part long, parts long, text string, loss_spans array<struct<start: long, end: long>>"
_PARSED_PARTS_SCHEMA = "conv_id long, part long, is_digested boolean, said binary, loss binary, counts array<long>"
_AUDIT_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def format_conversations(
    turns: DataFrame,
    chat_format: ChatFormat = INSTRUCT,
    add_generation_prompt: bool = False,
    part_turns: int = 1_024,
) -> DataFrame:
    """Apply a chat template to rows of ``conv_id``, ``turn``, ``role`` and ``text``, escaping roles and texts.

    The result has ``conv_id``, ``part``, ``parts``, ``text`` and ``loss_spans`` (code point offsets into that row's
    text). Each conversation produces one row unless it has more than ``part_turns`` turns. Longer ones are indexed
    and rendered in parallel, as parts numbered from 0 that concatenate to exactly the unsplit text.

    Null roles and texts become empty strings. Null turn numbers sort last, ties are broken by role and then text, and
    duplicate rows are kept as separate turns. Rows with a null id form one conversation. Other columns are ignored.
    """
    constants = chat_format.constants | {"add_generation_prompt": add_generation_prompt}
    render = partial(
        _render_parts,
        compile_template(chat_format.template, constants),
        chat_format.escaper(),
        part_turns,
    )
    message_cols = [
        F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")
    ]
    rows = turns.select(
        F.struct(F.col("conv_id").cast("long").alias("id")).alias("conversation"),
        F.struct(F.isnull("turn").alias("unnumbered"), "turn", *message_cols).alias(
            "message"
        ),
    )
    lengths = rows.groupBy("conversation").agg(F.count("*").alias("length"))
    long_conversations = materialize(lengths.filter(F.col("length") > part_turns))
    chunked = rows.withColumns({"part": F.lit(0), "length": F.lit(None)})
    if not long_conversations.isEmpty():
        unsplit = lookup(
            chunked,
            long_conversations.drop("length"),
            ["conversation"],
            "left_anti",
            spread_by=["message"],
        )
        chunked = unsplit.unionByName(
            _split_long_conversations(rows, long_conversations, part_turns)
        )
    parts = chunked.groupBy("conversation", "part", "length").agg(
        F.sort_array(F.collect_list("message")).alias("said")
    )
    return map_partition_rows(
        parts.select("conversation.id", "part", "length", "said.role", "said.text"),
        render,
        _PARTS_SCHEMA,
    )


def audit(formatted: DataFrame) -> DataFrame:
    """Compute counts and checksums per ``conv_id`` from ``INSTRUCT`` text to detect data loss, injection or bad spans.

    ``n_turns`` counts the parsed turns and ``turns_sha256`` hashes each one's role, a newline, its text and a newline.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text in the loss spans. ``formatted_chars`` is the total
    formatted length.

    Parts are parsed before the shuffle, and single-part conversations shuffle digests instead of text. SHA-256 is
    sequential, so the parts of a longer conversation are streamed through a single task, one at a time.
    """
    parsed = map_partition_rows(
        formatted.select("conv_id", "part", "parts", "text", "loss_spans"),
        _parse_parts,
        _PARSED_PARTS_SCHEMA,
    )
    return map_partition_rows(
        parsed.repartition("conv_id").sortWithinPartitions("conv_id", "part"),
        _aggregate_parts,
        _AUDIT_SCHEMA,
    )


def parse_turns(text: str) -> list[tuple[str, str]]:
    """Parse a conversation in the ``INSTRUCT`` format into ``(role, text)`` pairs."""
    turns = _INSTRUCT_TURN.findall(text)
    return [
        (_INSTRUCT_ROLES.get(marker, unescape(role)), unescape(content))
        for marker, role, content in turns
    ]


def _split_long_conversations(
    rows: DataFrame, long_conversations: DataFrame, part_turns: int
) -> DataFrame:
    """Return the turns of long conversations, each with its ``part`` number and the conversation's ``length``."""
    turns = lookup(rows, long_conversations, ["conversation"], spread_by=["message"])
    indexed = with_row_index(turns, ["conversation", "message"])
    start_offsets = indexed.groupBy("conversation").agg(
        F.min("position").alias("start")
    )
    with_offsets = lookup(
        indexed, start_offsets, ["conversation"], spread_by=["position"]
    )
    return with_offsets.selectExpr(
        "conversation",
        "message",
        f"(position - start) div {part_turns:d} as part",
        "length",
    )


def _render_parts(
    renderers: list, escape, part_turns: int, rows: Iterator[tuple]
) -> Iterator[tuple]:
    render_prefix, render_turn, render_suffix = renderers
    for conv_id, part, length, roles, texts in rows:
        length = length or len(roles)
        buffer = RenderBuffer()
        num_parts = -(-length // part_turns)
        if part == 0:
            render_prefix({}, buffer)
        for index, (role, text) in enumerate(
            zip(roles, texts, strict=True), part * part_turns
        ):
            fields = (
                escape(role),
                escape(text),
                index,
                index == 0,
                index == length - 1,
                length,
            )
            render_turn(dict(zip(TURN_FIELDS, fields, strict=True)), buffer)
        if part == num_parts - 1:
            render_suffix({}, buffer)
        yield conv_id, part, num_parts, "".join(buffer.pieces), buffer.spans


def _parse_parts(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, part, num_parts, text, spans in rows:
        turns = parse_turns(text)
        turns_text = "".join(f"{role}\n{content}\n" for role, content in turns)
        loss_text = "".join(
            unescape(text[span["start"] : span["end"]]) for span in spans
        )
        payloads = [
            sha256(s.encode()).digest() if num_parts == 1 else s.encode()
            for s in (turns_text, loss_text)
        ]
        yield conv_id, part, num_parts == 1, *payloads, [
            len(turns),
            len(loss_text),
            len(text),
        ]


def _aggregate_parts(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, parts in groupby(rows, itemgetter(0)):
        turns_hasher = sha256()
        loss_hasher = sha256()
        totals = [0, 0, 0]
        for _, _, is_hashed, turns_payload, loss_payload, counts in parts:
            turns_hasher.update(turns_payload)
            loss_hasher.update(loss_payload)
            totals = list(map(add, totals, counts))
        if not is_hashed:
            turns_payload = turns_hasher.digest()
            loss_payload = loss_hasher.digest()
        num_turns, loss_chars, formatted_chars = totals
        yield conv_id, num_turns, turns_payload.hex(), loss_chars, loss_payload.hex(), formatted_chars
