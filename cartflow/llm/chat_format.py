r"""Bring chat records of different layouts into one training format.

A record is JSON or a row with typed columns. The names and nesting of its fields
are its shape, and the hash of the shape selects the declared layout that says
where the turns are. JSON texts of over 20 million characters cannot be parsed by
Spark; in typed columns a text may have any length.
Turns of a conversation are put in order and written as

    ### role:
    text
    </turn>

Backslashes inside texts are doubled, and a backslash is put into every ``##``
and ``</``, so no text can contain a mark; removing one backslash before each
escaped character gives the text back. Only what an assistant says counts for
the training loss.

Everything here is column expressions. A conversation is one row of the result,
so its turns meet in one task.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql import types as T

MARK, END = "### ", "\n</turn>\n"
TRAINED_ROLE = "assistant"


#: SQL for a field, from its name and type.
Field = Callable[[str, str], str]


@dataclass(frozen=True)
class Layout:
    """A way to write a chat: an example of each shape it can have, and SQL for its turns.

    ``turns`` gives an array of (turn, role, text); it is called with a function
    that gives SQL for the field of a name and type.
    """

    name: str
    examples: tuple[str, ...]
    turns: Callable[[Field], str]


def json_field(name: str, kind: str) -> str:
    """A field of the variant ``record``."""
    return f"variant_get(record, '$.{name}', '{kind}')"


def typed_field(name: str, kind: str) -> str:
    """A column, whose structs must have their fields in the order of ``kind``."""
    return f"cast(`{name}` AS {kind})"


def _listed(path: str, role: str, text: str) -> Callable[[Field], str]:
    fields = f"array<struct<`{role}`: string, `{text}`: string>>"
    known = f"CASE m.`{role}` WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' ELSE m.`{role}` END"
    return lambda field: (f"transform({field(path, fields)}, (m, i) -> named_struct("
                          f"'turn', cast(i AS bigint), 'role', {known}, 'text', m.`{text}`))")


def _pair(asked: Callable[[Field], str], answered: str) -> Callable[[Field], str]:
    return lambda field: (f"array(named_struct('turn', 0L, 'role', 'user', 'text', {asked(field)}),"
                          f" named_struct('turn', 1L, 'role', 'assistant', 'text', {field(answered, 'string')}))")


def _instruction(field: Field) -> str:
    return f"concat_ws('\\n\\n', {field('instruction', 'string')}, nullif({field('input', 'string')}, ''))"


LAYOUTS = (
    Layout("turn_row", ('{"conv_id": 1, "turn": 0, "role": "", "text": ""}',),
           lambda field: (f"array(named_struct('turn', {field('turn', 'bigint')}, 'role', {field('role', 'string')},"
                          f" 'text', {field('text', 'string')}))")),
    Layout("messages", ('{"conv_id": 1, "messages": [{"role": "", "content": ""}]}',),
           _listed("messages", "role", "content")),
    Layout("exchange", ('{"conv_id": 1, "conversations": [{"from": "", "value": ""}]}',),
           _listed("conversations", "from", "value")),
    Layout("prompt", ('{"conv_id": 1, "prompt": "", "response": ""}',),
           _pair(lambda field: field("prompt", "string"), "response")),
    Layout("instruction", ('{"conv_id": 1, "instruction": "", "input": "", "output": ""}',), _pair(_instruction, "output")),
    Layout("bare_instruction", ('{"conv_id": 1, "instruction": "", "output": ""}',),
           _pair(lambda field: field("instruction", "string"), "output")),
)


def shape_hash(record: Column) -> Column:
    """Hash of a variant's field names and nesting, whatever the types of its values."""
    described = F.schema_of_variant(record)
    return F.xxhash64(F.regexp_replace(described, r": (?!OBJECT<|ARRAY<)[A-Z_]+(\(\d+,\d+\))?", ""))


def canonical_turns(records: DataFrame, column: str = "json", layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """(conv_id, layout, turn, role, text) for every turn of ``records``, which have JSON in one column.

    A record of an unknown shape, or text that is not JSON, gives one row whose
    layout, turn, role and text are null, so that it can be counted or kept aside.
    """
    parsed = records.select(F.try_parse_json(column).alias("record"))
    shaped = parsed.select("record", shape_hash(F.col("record")).alias("shape"))
    layout, turns = F.lit(None).cast("string"), F.lit(None).cast("array<struct<turn: bigint, role: string, text: string>>")
    for known in layouts:
        fits = F.lit(False)
        for example in known.examples:
            fits = fits | (F.col("shape") == shape_hash(F.parse_json(F.lit(example))))
        layout, turns = F.when(fits, F.lit(known.name)).otherwise(layout), F.when(fits, F.expr(known.turns(json_field))).otherwise(turns)
    return (shaped.select(F.try_variant_get("record", "$.conv_id", "bigint").alias("conv_id"), layout.alias("layout"),
                          F.explode_outer(turns).alias("t"))
            .select("conv_id", "layout", "t.turn", "t.role", "t.text"))


def _example(kind: T.DataType) -> object:
    """A value whose JSON has the fields of a type."""
    if isinstance(kind, T.StructType):
        return {field.name: _example(field.dataType) for field in kind}
    return [_example(kind.elementType)] if isinstance(kind, T.ArrayType) else ""


def canonical_rows(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """(conv_id, layout, turn, role, text) for every turn of ``records``, whose columns are a layout's fields.

    The column types have one shape, which is hashed and looked up once. A
    table of an unknown shape is an error.
    """
    def shape(example: str) -> Column:
        return shape_hash(F.parse_json(F.lit(example)))

    own = json.dumps(_example(records.schema))
    known = [(layout, shape(own) == shape(example)) for layout in layouts for example in layout.examples]
    fits = records.sparkSession.range(1).select(*(same.alias(str(i)) for i, (_, same) in enumerate(known))).first()
    layout = next((layout for (layout, _), same in zip(known, fits) if same), None)
    if layout is None:
        raise ValueError(f"no layout has the columns {records.schema.simpleString()}")
    turns = records.select(F.col("conv_id").cast("long").alias("conv_id"), F.explode_outer(F.expr(layout.turns(typed_field))).alias("t"))
    return turns.select("conv_id", F.lit(layout.name).alias("layout"), "t.turn", "t.role", "t.text")


def escape(text: Column) -> Column:
    out = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for _ in range(2):  # the second time for marks that overlap
        out = F.replace(out, F.lit("##"), F.lit("#\\#"))
    return F.replace(out, F.lit("</"), F.lit("<\\/"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_chats(turns: DataFrame) -> DataFrame:
    """(conv_id, formatted, segments) for each conversation of ``turns`` (conv_id, turn, role, text).

    The segments (text, loss) make up the formatted text in order; those with
    ``loss`` are trained on. Null roles and texts are empty. Turns with the
    same number, also repeated rows, stay and are ordered by role and text.
    A record of an unknown layout stops the job; filter on ``layout`` to keep
    such records aside instead.
    """
    if "layout" in turns.columns:
        unread = F.raise_error(F.concat(F.lit("chat record of an unknown layout, conv_id "), F.coalesce(F.col("conv_id").cast("string"), F.lit("null"))))
        turns = turns.withColumn("role", F.when(F.col("layout").isNull(), unread.cast("string")).otherwise(F.col("role")))
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", role.alias("role"), text.alias("text")))).alias("turns"))
    named = lambda r: F.replace(F.replace(escape(r), F.lit(":"), F.lit("\\:")), F.lit("\n"), F.lit("\\\n"))
    part = lambda content, loss: F.struct(content.alias("text"), loss.alias("loss"))
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        part(F.concat(F.lit(MARK), named(t["role"]), F.lit(":\n")), F.lit(False)),
        part(escape(t["text"]), t["role"] == TRAINED_ROLE),
        part(F.lit(END), F.lit(False)))))
    return (ordered.select("conv_id", segments.alias("segments"))
            .select("conv_id", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "segments"))


def read_chats(formatted: str = "formatted") -> Column:
    """The turns (role, text) that a formatted text holds."""
    pieces = F.split(F.col(formatted), END, -1)

    def turn(piece: Column) -> Column:
        colon = F.instr(piece, F.lit(":\n"))
        return F.struct(unescape(F.substring(piece, F.lit(len(MARK) + 1), colon - len(MARK) - 1)).alias("role"),
                        unescape(F.substring(piece, colon + 2, F.length(piece))).alias("text"))

    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn)


def trained_text(segments: str = "segments") -> Column:
    """All text that counts for the loss, unescaped."""
    return unescape(F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: s["text"]), ""))
