"""Chat formatting: records of many layouts as turns, and turns as one training text with a loss mask. Column functions only.

A record is JSON. The known fields that it has, as nested paths, are hashed into a fingerprint, which selects the
mapping to turns; unknown fields do not matter. In the formatted text control strings mark the turns. Where such a string
stands inside a text, a backslash is put into it, and one more if backslashes are there already, so that reading back
gives the text as it was.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BEGIN, END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"
#: Names of the speakers in other layouts.
ROLES = {"human": "user", "gpt": "assistant", "model": "assistant", "bot": "assistant"}

_SCHEMA = ("messages array<struct<role:string,content:string>>, conversations array<struct<from:string,value:string>>, system string, "
           "instruction string, input string, output string, prompt string, response string, completion string, question string, answer string")
_NESTED = {"messages[].content": ("messages", "content"), "messages[].role": ("messages", "role"),
           "conversations[].from": ("conversations", "from"), "conversations[].value": ("conversations", "value")}
_PATHS = sorted([*_NESTED, "system", "instruction", "input", "output", "prompt", "response", "completion", "question", "answer"])
_TURNS = "array<struct<role:string,text:string>>"


@dataclass(frozen=True)
class Layout:
    """A mapping to turns. `turns` lists role and fields; fields of one turn are joined by an empty line. A list field gives all turns itself."""

    name: str
    needs: tuple[str, ...]
    turns: tuple[tuple[str, tuple[str, ...]], ...] = ()
    listed: tuple[str, str, str] | None = None
    may_have: tuple[str, ...] = field(default=())


#: Fields that may stand beside a list of turns; a question there repeats one of them.
_BESIDE_LIST = ("system", "prompt", "instruction", "question")

LAYOUTS = (
    Layout("messages", ("messages[].content", "messages[].role"), listed=("messages", "role", "content"), may_have=_BESIDE_LIST),
    Layout("conversations", ("conversations[].from", "conversations[].value"), listed=("conversations", "from", "value"), may_have=_BESIDE_LIST),
    Layout("instruction", ("instruction", "output"), (("user", ("instruction", "input")), ("assistant", ("output",))), may_have=("input", "system")),
    Layout("instruction-response", ("instruction", "response"), (("user", ("instruction", "input")), ("assistant", ("response",))), may_have=("input", "system")),
    Layout("question-response", ("question", "response"), (("user", ("question",)), ("assistant", ("response",))), may_have=("system",)),
    Layout("prompt-response", ("prompt", "response"), (("user", ("prompt",)), ("assistant", ("response",))), may_have=("system",)),
    Layout("prompt-completion", ("prompt", "completion"), (("user", ("prompt",)), ("assistant", ("completion",))), may_have=("system",)),
    Layout("question-answer", ("question", "answer"), (("user", ("question",)), ("assistant", ("answer",))), may_have=("system",)),
)


def fingerprints(layout: Layout) -> list[str]:
    """Hashes of all sets of field paths that a layout covers."""
    return [hashlib.sha256(",".join(sorted(layout.needs + more)).encode()).hexdigest()
            for n in range(len(layout.may_have) + 1) for more in combinations(layout.may_have, n)]


def _present(record: Column, path: str) -> Column:
    if path not in _NESTED:
        return record[path].isNotNull()
    outer, inner = _NESTED[path]
    return F.exists(record[outer], lambda m: m[inner].isNotNull())


def _fingerprint(record: Column) -> Column:
    return F.sha2(F.concat_ws(",", *(F.when(_present(record, path), path) for path in _PATHS)), 256)


def _turns(record: Column, layout: Layout) -> Column:
    turn = lambda role, text: F.struct(role.alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    if layout.listed:
        name, role, text = layout.listed
        known = F.create_map(*(F.lit(x) for pair in ROLES.items() for x in pair))
        speaker = lambda m: F.coalesce(F.element_at(known, m[role]), m[role], F.lit(""))
        out = F.transform(record[name], lambda m: turn(speaker(m), m[text]))
    else:
        out = F.array(*(turn(F.lit(role), F.concat_ws("\n\n", *(record[f] for f in fields))) for role, fields in layout.turns))
    return F.concat(F.when(record["system"].isNotNull(), F.array(turn(F.lit("system"), record["system"]))).otherwise(F.array().cast(_TURNS)), out)


def turns(df: DataFrame, record: str = "record") -> DataFrame:
    """Add layout and turns, an array of role and text, from a column of JSON records.

    Null records, broken JSON and unknown layouts have a null layout and null turns. A null role or text is empty.
    """
    parsed = df.withColumn("_record", F.from_json(F.col(record), _SCHEMA, {"maxStringLen": str(2**31 - 1)})).withColumn("_fingerprint", _fingerprint(F.col("_record")))
    name, found = F.lit(None).cast("string"), F.lit(None).cast(_TURNS)
    for layout in LAYOUTS:
        fits = F.col("_fingerprint").isin(fingerprints(layout))
        name, found = F.when(fits, layout.name).otherwise(name), F.when(fits, _turns(F.col("_record"), layout)).otherwise(found)
    return parsed.withColumns({"layout": name, "turns": found}).drop("_record", "_fingerprint")


def records(rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One JSON record for each conversation of a table with a row for each turn, in order of turn, then role and text.

    Repeated rows stay. Rows with a null conversation id form one conversation; a null turn comes first.
    """
    one = F.struct(F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("content"))
    grouped = rows.groupBy(conversation).agg(F.sort_array(F.collect_list(one)).alias("all"))
    listed = F.transform("all", lambda m: F.struct(m["role"].alias("role"), m["content"].alias("content")))
    return grouped.select(conversation, F.to_json(F.struct(listed.alias("messages"))).alias("record"))


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _one_line(role: Column) -> Column:
    """A role with line breaks as a backslash and n, and its own backslashes doubled."""
    return F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))


def _as_given(line: Column) -> Column:
    parts = F.split(line, r"\\\\", -1)
    return F.array_join(F.transform(parts, lambda p: F.replace(p, F.lit("\\n"), F.lit("\n"))), "\\")


def formatted(df: DataFrame, found: str = "turns") -> DataFrame:
    """Add segments, the pieces of the training text with a flag for those that the loss counts, and formatted, the pieces joined.

    The loss counts the texts of assistant turns without their marks. Null turns give an empty text.
    """
    piece = lambda text, trained: F.struct(text.alias("text"), trained.alias("trained"))
    pieces = F.flatten(F.transform(F.coalesce(F.col(found), F.array().cast(_TURNS)), lambda t: F.array(
        piece(F.concat(F.lit(BEGIN), escaped(_one_line(t["role"])), F.lit("\n")), F.lit(False)),
        piece(escaped(t["text"]), t["role"] == TRAINED_ROLE),
        piece(F.lit(END + "\n"), F.lit(False)))))
    return df.withColumn("segments", pieces).withColumn("formatted", F.array_join("segments.text", ""))


def read_back(text: Column) -> Column:
    """The turns of a formatted text."""
    parts = F.filter(F.split(text, r"<\|im_end\|>\n", -1), lambda p: p != "")
    inner = lambda p: F.substring(p, len(BEGIN) + 1, F.length(p))
    return F.transform(parts, lambda p: F.struct(_as_given(unescaped(F.substring_index(inner(p), "\n", 1))).alias("role"),
                                                 unescaped(F.regexp_replace(p, r"^[^\n]*\n", "")).alias("text")))
