"""Chat formatting of conversations stored in different layouts.

The nested field paths of a table's schema are hashed to a fingerprint, which
selects a declarative mapping from that layout to canonical turns.  Turns are
then written with a template that marks roles and ends; strings in texts that
could be taken for marks are escaped and can be restored exactly.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

ROLE_MARK, TEXT_MARK, END_MARK = "<|role|>", "<|text|>", "<|end|>"
# What a text may not hold unescaped: these marks, and the marks of other common templates.
CONTROL = r"(?:\|[a-z_]+\|>|/?s>|/?INST\]|</?SYS>>)"

_TURNS = "array<struct<role:string,text:string>>"


def field_paths(kind: DataType, prefix: str = "") -> list[str]:
    """Dotted paths of all fields below a type; ``[]`` marks array elements."""
    if isinstance(kind, StructType):
        return [path for field in kind for path in (f"{prefix}.{field.name}".lstrip("."), *field_paths(field.dataType, f"{prefix}.{field.name}".lstrip(".")))]
    if isinstance(kind, ArrayType):
        return field_paths(kind.elementType, f"{prefix}[]")
    return []


def fingerprint(paths: list[str]) -> str:
    """Hash of a set of field paths, whatever their order."""
    return hashlib.sha256("\n".join(sorted(set(paths))).encode()).hexdigest()


def _turn(role: str, text: str) -> str:
    return f"named_struct('role', '{role}', 'text', {text})"


# Layout: its field paths besides conv_id, and the SQL expression of its turns.
LAYOUTS = {
    "messages": (
        ["messages", "messages[].role", "messages[].content"],
        "transform(messages, m -> named_struct('role', m.role, 'text', m.content))",
    ),
    "speakers": (
        ["conversations", "conversations[].from", "conversations[].value"],
        "transform(conversations, m -> named_struct('role', CASE m.from WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' ELSE m.from END, 'text', m.value))",
    ),
    "prompt": (["prompt", "completion"], f"array({_turn('user', 'prompt')}, {_turn('assistant', 'completion')})"),
    "system prompt": (
        ["system", "prompt", "completion"],
        f"array({_turn('system', 'system')}, {_turn('user', 'prompt')}, {_turn('assistant', 'completion')})",
    ),
    "instruction": (
        ["instruction", "input", "output"],
        "array("
        + _turn("user", "concat_ws('\\n\\n', instruction, nullif(input, ''))")
        + ", "
        + _turn("assistant", "output")
        + ")",
    ),
}
MAPPINGS = {fingerprint(paths): turns for paths, turns in LAYOUTS.values()}


def canonical_turns(records: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """``conv_id`` and ``turns`` (array of role and text) of records in any known layout.

    The layout is found by the field paths of all columns but the id.  Null
    texts become empty and null lists have no turn.  Raises ValueError for an
    unknown layout, naming its paths.
    """
    paths = [path for path in field_paths(records.schema) if path != id_column]
    turns = MAPPINGS.get(fingerprint(paths))
    if turns is None:
        raise ValueError(f"no chat layout has exactly these fields: {sorted(set(paths))}")
    filled = F.transform(F.expr(turns), lambda turn: F.struct(turn["role"].alias("role"), F.coalesce(turn["text"], F.lit("")).alias("text")))
    return records.select(F.col(id_column).alias("conv_id"), F.coalesce(filled, F.array().cast(_TURNS)).alias("turns"))


def group_turns(rows: DataFrame) -> DataFrame:
    """Rows of single turns (conv_id, turn, role, text) as records with a list of messages.

    Turns are ordered by number, then role, then text; repeated rows stay.
    """
    messages = F.sort_array(F.collect_list(F.struct("turn", "role", F.col("text").alias("content"))))
    return rows.groupBy("conv_id").agg(messages.alias("m")).select("conv_id", F.expr("transform(m, x -> named_struct('role', x.role, 'content', x.content))").alias("messages"))


def escape(text: Column) -> Column:
    """Text in which no control string is left: backslashes are doubled, and one splits each control string."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), rf"([<\[])(?={CONTROL})", r"$1\\")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.replace(F.regexp_replace(text, rf"([<\[])\\(?={CONTROL})", "$1"), F.lit("\\\\"), F.lit("\\"))


def format_chats(turned: DataFrame) -> DataFrame:
    """``conv_id``, ``formatted`` text and ``loss_mask`` for canonical turns.

    Each turn is a block: role mark, role, text mark, text, end mark.  The mask
    has one entry for each assistant turn: the number of its block, and start
    and length of its text in that block, in code points.  Null roles are
    written as empty.
    """
    pieces = F.transform("turns", lambda turn: F.struct(escape(F.coalesce(turn["role"], F.lit(""))).alias("role"), escape(turn["text"]).alias("text")))
    blocks = F.transform("pieces", lambda turn: F.concat(F.lit(ROLE_MARK), turn["role"], F.lit(TEXT_MARK), turn["text"], F.lit(END_MARK)))
    spans = F.transform(
        "pieces",
        lambda turn, i: F.struct(
            turn["role"].alias("role"),
            i.alias("block"),
            (F.length(turn["role"]) + len(ROLE_MARK) + len(TEXT_MARK)).alias("start"),
            F.length(turn["text"]).alias("length"),
        ),
    )
    mask = F.transform(F.filter(spans, lambda span: span["role"] == "assistant"), lambda span: span.dropFields("role"))
    return turned.select("conv_id", pieces.alias("pieces")).select("conv_id", F.array_join(blocks, "").alias("formatted"), mask.alias("loss_mask"))


def parse_chats(formatted: DataFrame) -> DataFrame:
    """``conv_id``, ``turns`` and ``loss_texts`` read back from formatted text and mask."""
    # Quoted for the splitter; the last part is what follows the last end mark, nothing.
    blocks = F.split("formatted", rf"\Q{END_MARK}\E")
    blocks = F.slice(blocks, 1, F.size(blocks) - 1)
    split = formatted.select("conv_id", "loss_mask", blocks.alias("blocks"))

    def turn(block: Column) -> Column:
        return F.struct(
            unescape(F.substring(F.substring_index(block, TEXT_MARK, 1), len(ROLE_MARK) + 1, 2**30)).alias("role"),
            unescape(F.substring_index(block, TEXT_MARK, -1)).alias("text"),
        )

    masked = F.transform("loss_mask", lambda span: unescape(F.get(F.col("blocks"), span["block"]).substr(span["start"] + 1, span["length"])))
    return split.select("conv_id", F.transform("blocks", turn).alias("turns"), masked.alias("loss_texts"))


def chat_digests(formatted: DataFrame) -> DataFrame:
    """Counts and digests of the turns and of the text under the loss mask, read back from the output."""
    said = F.array_join(F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))), "")
    parsed = parse_chats(formatted.select(F.struct("conv_id", F.length("formatted").cast("long").alias("chars")).alias("conv_id"), "formatted", "loss_mask"))
    return parsed.select("conv_id", F.size("turns").cast("long").alias("n_turns"), said.alias("said"), F.array_join("loss_texts", "").alias("loss")).select(
        "conv_id.conv_id",
        "n_turns",
        F.sha2("said", 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.col("conv_id.chars").alias("formatted_chars"),
    )
