"""Secrets in texts: known forms by pattern, others by tests of randomness. Column functions only.

Any longer run of the base64 alphabet is a candidate. Its encoding is inferred from its characters, then three
tests ask whether it could be random: chi-squared for a uniform alphabet, runs above and below the middle of the
alphabet, and correlation of neighbours. Short strings pass such tests by chance, so passing is not enough: the string
must also be far more likely as random characters than as language, by its letters and by how often letter case, digits and
marks take turns. The evidence for this grows with length, and the share of false discoveries is controlled among candidates
of similar length over all texts.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_ACCESS, _HEX = r"(AKIA[A-Z0-9]{16,})", r"([0-9a-f]{24,})"
_CANDIDATE = r"([A-Za-z0-9+/_-]{24,}={0,2})"
KINDS = ("assign", "access", "hex", "random")
LEAST_ASSIGNED = 6
#: Share of natural strings among those reported as random.
FALSE_DISCOVERIES = 0.01
#: Letters of language in percent, from a to z, and the chance that the next character is of another class (lower case, upper case,
#: digit, mark). The chance is that of names in code and of paths, where words are short.
_LETTERS = (8.2, 1.5, 2.8, 4.3, 12.7, 2.2, 2.0, 6.1, 7.0, 0.2, 0.8, 4.0, 2.4, 6.7, 7.5, 1.9, 0.1, 6.0, 6.3, 9.1, 2.8, 1.0, 2.4, 0.2, 2.0, 0.1)
_CHANGES = 0.3
#: Surprise of each ASCII character within its class, in decades.
_SURPRISE = [-math.log10(_LETTERS[ord(c.lower()) - 97] / 100) if c.isalpha() else 1.0 if c.isdigit() else math.log10(5) for c in map(chr, range(128))]
_SPAN = "struct<start:int,end:int,kind:int,value:string>"


def _running(numbers: Column, join: Callable[[Column, Column], Column]) -> Column:
    """Running totals of whole numbers."""
    step = lambda seen, n: F.concat(seen, F.array(join(F.coalesce(F.try_element_at(seen, F.lit(-1)), F.lit(0)), n)))
    return F.aggregate(numbers, F.array().cast("array<int>"), step)


def _spans(text: Column, pattern: str, kind: int, group: int = 0) -> Column:
    """Start, end and `group` of all matches, leftmost first; positions in code points, end exclusive."""
    gaps, hits = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    lengths = F.transform(F.arrays_zip(gaps.alias("gap"), hits.alias("hit")), lambda x: F.length(x["gap"]) + F.coalesce(F.length(x["hit"]), F.lit(0)))
    found = F.arrays_zip(_running(lengths, lambda a, b: a + b).alias("end"), hits.alias("hit"), F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))
    span = lambda x: F.struct((x["end"] - F.length(x["hit"])).alias("start"), x["end"].alias("end"), F.lit(kind).alias("kind"), x["value"].alias("value"))
    none = F.array().cast(f"array<{_SPAN}>")
    return F.when(text.rlike(pattern), F.transform(F.filter(found, lambda x: x["hit"].isNotNull()), span)).otherwise(none)


def _known(text: Column) -> Column:
    """Spans of the known forms by start, then kind."""
    assigned = F.filter(_spans(text, _ASSIGN, 0, 2), lambda s: F.length(s["value"]) >= LEAST_ASSIGNED)
    return F.array_sort(F.concat(assigned, _spans(text, _ACCESS, 1), _spans(text, _HEX, 2)), _by_place)


def _by_place(a: Column, b: Column) -> Column:
    key = lambda s: s["start"].cast("long") * 8 + s["kind"]
    return F.signum(key(a) - key(b)).cast("int")


def _evidence(value: Column) -> Column:
    """Length class and, in half decades, how much likelier the string is as random characters than as language; 0 if a test of randomness fails.

    Language reaches such a ratio with a chance of at most its inverse.
    """
    n = F.length(value).cast("double")
    chars = F.transform(F.split(value, ""), lambda c: F.ascii(c))
    counts = F.transform(F.array_distinct(F.split(value, "")), lambda c: n - F.length(F.replace(value, c)))
    squares = F.aggregate(counts, F.lit(0.0), lambda a, c: a + c * c)
    hexadecimal = value.rlike("^([0-9a-f]+|[0-9A-F]+)$")
    base32 = value.rlike("^[A-Z2-7]+=*$")
    size = F.when(hexadecimal, 16.0).when(base32, 32.0).otherwise(64.0)
    middle = F.when(hexadecimal, ord("8")).when(base32, ord("J")).otherwise(ord("V"))
    uniform = squares * size / n - n <= size - 1 + 2.33 * F.sqrt(2 * (size - 1))
    pairs = F.arrays_zip(F.slice(chars, 1, F.size(chars) - 1).alias("a"), F.slice(chars, 2, F.size(chars) - 1).alias("b"))
    total = lambda f: F.aggregate(chars, F.lit(0.0), lambda a, c: a + f(c))
    above = total(lambda c: F.when(c >= middle, 1.0).otherwise(0.0))
    runs = F.aggregate(pairs, F.lit(1.0), lambda a, p: a + F.when((p["a"] >= middle) != (p["b"] >= middle), 1.0).otherwise(0.0))
    mean_runs = 2 * above * (n - above) / n + 1
    run_score = (runs - mean_runs) / F.sqrt(F.greatest((mean_runs - 1) * (mean_runs - 2) / (n - 1), F.lit(0.25)))
    mean = total(lambda c: c.cast("double")) / n
    spread = total(lambda c: (c - mean) * (c - mean))
    product = F.aggregate(pairs, F.lit(0.0), lambda a, p: a + (p["a"] - mean) * (p["b"] - mean))
    serial = product / F.greatest(spread, F.lit(1e-9)) * F.sqrt(n)
    random = uniform & (run_score * run_score + serial * serial <= 9.21) & value.rlike("[0-9]") & value.rlike("[A-Za-z]")
    classes = F.regexp_replace(F.regexp_replace(F.regexp_replace(F.regexp_replace(value, "[a-z]+", "."), "[A-Z]+", ","), "[0-9]+", ";"), "[+/_=-]+", ":")
    changes = F.length(classes) - 1
    surprise = total(lambda c: F.element_at(F.lit(_SURPRISE), c + 1)) - changes * math.log10(_CHANGES / 3) - (n - 1 - changes) * math.log10(1 - _CHANGES)
    decades = F.greatest(surprise - n * F.log10(size), F.lit(0.0))
    return F.struct(F.floor(F.log2(n) * 2).cast("int").alias("length_class"), F.when(random, F.least(F.floor(2 * decades), F.lit(60))).otherwise(0).cast("int").alias("level"))


def _tested(text: Column) -> Column:
    """Candidates with their evidence."""
    return F.transform(_spans(text, _CANDIDATE, 3), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"), _evidence(s["value"]).alias("e")))


def limits(docs: DataFrame, text: str = "text") -> dict[int, int]:
    """Least level for each length class at which at most FALSE_DISCOVERIES of the candidates would be language.

    Benjamini-Hochberg over all documents, from counts by class and level; the driver gets 61 rows a class at most.
    """
    own = F.coalesce(docs[text].cast("string"), F.lit(""))
    counted = (docs.where(own.rlike(_CANDIDATE)).select(F.explode(_tested(own)).alias("c")).groupBy("c.e.length_class", "c.e.level").count().collect())
    out: dict[int, int] = {}
    for length in {r["length_class"] for r in counted}:
        rows = sorted(((r["level"], r["count"]) for r in counted if r["length_class"] == length), reverse=True)
        tests, passed = sum(n for _, n in rows), 0
        for level, n in rows:
            passed += n
            if level and 10 ** (-level / 2) <= FALSE_DISCOVERIES * passed / tests:
                out[length] = level
    return out


def scan(docs: DataFrame, found_limits: dict[int, int], text: str = "text") -> DataFrame:
    """Add secrets, an array of spans (start, end, kind) by start and kind: known forms, and random strings outside them.

    kind indexes KINDS; positions count code points and end is exclusive. Null and empty texts have an empty array. Repeated rows
    stay, no documents give no rows, and an input column secrets is replaced.
    """
    own = F.coalesce(docs[text].cast("string"), F.lit(""))
    least = F.create_map(*(F.lit(x) for pair in found_limits.items() for x in pair)) if found_limits else None
    plain = lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))
    known = F.transform(_known(own), plain)
    marked = docs.withColumn("secrets", known)
    if least is None:
        return marked
    apart = lambda s: ~F.exists(F.col("secrets"), lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))
    random = F.filter(_tested(own), lambda s: (s["e"]["level"] >= F.coalesce(F.element_at(least, s["e"]["length_class"]), F.lit(99))) & apart(s))
    return marked.withColumn("secrets", F.array_sort(F.concat("secrets", F.transform(random, plain)), _by_place))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*(F.lit(k) for k in KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def redact(docs: DataFrame, text: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """The documents with every secret replaced by a mark; overlapping spans become one. Texts without secrets stay as they are."""
    rows = docs.select(F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("row"), docs[text].cast("string").alias("text"))
    found = scan(rows, limits(docs, text))
    # A span begins a new piece unless an earlier one reaches over its start.
    reached = _running(F.col("secrets.end"), F.greatest)
    spans = F.arrays_zip(F.concat(F.array(F.lit(0)), reached).alias("at"), F.concat(F.col("secrets.start"), F.array(F.length("text"))).alias("start"))
    last = F.size("secrets")
    piece = lambda s, i: F.when(s["start"] < s["at"], "").otherwise(F.concat(F.substring(F.col("text"), s["at"] + 1, s["start"] - s["at"]), F.when(i < last, mark).otherwise("")))
    clean = F.when(last > 0, F.array_join(F.transform(spans, piece), "")).otherwise(F.col("text"))
    return found.select(*((clean if c == text else F.col("row").getField(c)).alias(c) for c in docs.columns))
