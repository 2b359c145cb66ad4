"""Chat formatting: records of many layouts become one training format.

A record's nested field paths are hashed to a fingerprint, which selects a declarative mapping to
canonical turns. Turns are written between control strings, with the control characters inside
texts escaped reversibly, and the assistant's texts are marked for the loss.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, functions as F


@dataclass(frozen=True)
class Layout:
    """A record layout. Either `turns` names a list whose items have a role and a text field, or
    `fields` lists single fields with the role each one speaks for."""

    name: str
    turns: str = ""
    role: str = ""
    text: str = ""
    fields: tuple[tuple[str, str], ...] = ()
    roles: dict[str, str] = field(default_factory=dict)

    @property
    def paths(self) -> list[str]:
        """The nested field paths it reads, sorted; [] stands for the items of a list."""
        single = [name for name, _ in self.fields]
        return sorted(single or [self.turns, f"{self.turns}[].{self.role}", f"{self.turns}[].{self.text}"])


LAYOUTS = (
    Layout("messages", "messages", "role", "content"),
    Layout("shared", "conversations", "from", "value", roles={"human": "user", "gpt": "assistant"}),
    Layout("instruction", fields=(("instruction", "system"), ("input", "user"), ("output", "assistant"))),
    Layout("prompt", fields=(("prompt", "user"), ("response", "assistant"))),
)
OPEN, CLOSE = "<turn>", "</turn>\n"
#: Escapes inside texts and roles. After escaping, a backslash only ever starts one of these.
ESCAPES = (("\\", "\\b"), ("<", "\\l"))
LINE = ("\n", "\\n")
#: Reads JSON texts of any length; variants take no string over 20,000,000 characters and no record over 128 MiB.
ANY_LENGTH = {"maxStringLen": str(2 ** 31 - 1)}


def field_paths(top: Column, items: dict[str, Column], layouts: tuple[Layout, ...]) -> Column:
    """The nested field paths of a record that some layout reads, sorted. `top` are its own field
    names, `items` the field names in each list's items. Further fields do not matter."""
    def inside(name: str, names: Column) -> Column:
        return F.transform(F.coalesce(names, F.array().cast("array<string>")), lambda n: F.concat(F.lit(f"{name}[]."), n))

    read = sorted({path for layout in layouts for path in layout.paths})
    return F.array_sort(F.array_intersect(F.concat(top, *[inside(name, names) for name, names in items.items()]), F.array(*[F.lit(path) for path in read])))


def _item_names(items: Column) -> Column:
    return F.flatten(F.transform(items, lambda i: F.coalesce(F.map_keys(i), F.array().cast("array<string>"))))


def _turns(layout: Layout) -> Column:
    if layout.fields:
        said = F.array(*[F.struct(F.lit(role).alias("role"), F.coalesce(
            F.try_variant_get("_v", f"$.{name}", "string"), F.lit("")).alias("text")) for name, role in layout.fields])
        return said
    return _read_items(layout, F.try_variant_get(
        "_v", f"$.{layout.turns}", f"array<struct<`{layout.role}`:string,`{layout.text}`:string>>"))


def _read_items(layout: Layout, items: Column) -> Column:
    def turn(item: Column) -> Column:
        role = F.coalesce(item[layout.role], F.lit(""))
        known = role
        for theirs, ours in layout.roles.items():
            known = F.when(role == theirs, F.lit(ours)).otherwise(known)
        return F.struct(known.alias("role"), F.coalesce(item[layout.text], F.lit("")).alias("text"))

    return F.transform(items, turn)


def _long_turns(layout: Layout) -> Column:
    """The turns of a record too long for a variant."""
    if layout.fields:
        return F.array(*[F.struct(F.lit(role).alias("role"), F.coalesce(F.col("_m")[name], F.lit("")).alias("text"))
                         for name, role in layout.fields])
    return _read_items(layout, F.from_json(F.col("_m")[layout.turns], "array<map<string,string>>", ANY_LENGTH))


def canonical_turns(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Adds `layout` and `turns` (role, text) to rows with a JSON text column `record`, in place of
    columns that have these names. Nulls read as empty. A record matches the layout whose fields it
    has, whatever other fields stand beside them. One that is no JSON, matches no layout or has the
    fields of several keeps its row with both null."""
    lists = sorted({layout.turns for layout in layouts if layout.turns})
    df = records.withColumn("_v", F.try_parse_json("record"))
    df = df.withColumn("_m", F.when(F.col("_v").isNull(), F.from_json("record", "map<string,string>", ANY_LENGTH)))
    short = field_paths(F.map_keys(F.try_variant_get("_v", "$", "map<string,variant>")), {
        name: _item_names(F.try_variant_get("_v", f"$.{name}", "array<map<string,variant>>")) for name in lists}, layouts)
    long = field_paths(F.map_keys("_m"), {
        name: _item_names(F.from_json(F.col("_m")[name], "array<map<string,string>>", ANY_LENGTH)) for name in lists}, layouts)
    df = df.withColumn("_f", F.xxhash64(F.when(F.col("_v").isNotNull(), short).otherwise(long)))
    name, turns = F.lit(None).cast("string"), F.lit(None).cast("array<struct<role:string,text:string>>")
    for layout in layouts:
        match = F.col("_f") == F.xxhash64(F.array(*[F.lit(path) for path in layout.paths]))
        name = F.when(match, F.lit(layout.name)).otherwise(name)
        turns = F.when(match, F.when(F.col("_v").isNotNull(), _turns(layout)).otherwise(_long_turns(layout))).otherwise(turns)
    return df.withColumn("layout", name).withColumn("turns", turns).drop("_v", "_f", "_m")


def escape(text: Column) -> Column:
    for plain, code in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescape(text: Column) -> Column:
    for plain, code in (LINE, *reversed(ESCAPES)):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def format_chats(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Adds `segments` to the canonical turns: the formatted text in pieces, each with a flag that
    says whether it counts for the loss (the assistant's texts do), and `formatted`, the pieces
    joined. A record without turns formats as an empty text, an unmapped one as null."""
    def pieces(t: Column) -> Column:
        piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        no = F.lit(False)
        return F.array(piece(F.concat(F.lit(OPEN), F.replace(escape(t["role"]), F.lit(LINE[0]), F.lit(LINE[1])), F.lit("\n")), no),
                       piece(escape(t["text"]), t["role"] == "assistant"), piece(F.lit(CLOSE), no))

    df = canonical_turns(records, layouts).withColumn("segments", F.flatten(F.transform("turns", pieces)))
    return df.withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted text holds."""
    parts = F.split(formatted, CLOSE)

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        return F.struct(unescape(F.substring(role, F.lit(len(OPEN) + 1), F.length(role))).alias("role"),
                        unescape(F.substring(part, F.length(role) + 2, F.length(part))).alias("text"))

    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)


def loss_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
