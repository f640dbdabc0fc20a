"""URL filter: host and path rules first, then a weighted vocabulary of unwanted terms.

An Aho-Corasick automaton finds all terms of the vocabulary in one pass over a URL. A hit counts when no
letter or digit touches it and it is not part of a harmless phrase. One strict term rejects a URL, soft terms only together.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm import arrays

#: Terms that reject a URL alone, and terms that reject it when SOFT_HITS different ones occur: adult sites, gambling, pills, piracy, scams.
STRICT = ("blowjob", "camgirls", "casino", "cialis", "escorts", "gangbang", "hardcore-sex", "hentai", "keygen", "milf", "online-gambling", "porn", "porno",
          "pornography", "sex-cams", "sexcams", "sportsbook", "viagra", "warez", "xxx")
SOFT = ("adult", "adults", "cams", "dating", "erotic", "escort", "fetish", "hot", "naked", "nude", "nudes", "sex", "sexy", "webcam",
        "bet", "bets", "betting", "bonus", "gambling", "jackpot", "lottery", "poker", "roulette", "slots", "win",
        "cheap", "pharmacy", "pills", "prescription", "crack", "cracked", "download", "free", "nulled", "serial", "torrent",
        "ads", "click", "deals", "fake", "loans", "malware", "payday", "phishing", "prize", "replica", "spam", "tracker")
SOFT_HITS = 2
#: Phrases in which those terms are harmless. A hyphen in a term or phrase also stands for "_", "+", "." and a space.
HARMLESS = ("adult-education", "adult-learning", "adult-literacy", "anti-malware", "anti-phishing", "anti-spam", "free-download", "free-software", "malware-removal",
            "phishing-awareness", "report-phishing", "report-spam", "safe-sex", "same-sex", "sex-education", "stop-spam", "young-adult", "young-adults")
_SEPARATOR = re.compile(r"%20|[_+.\s]")


@dataclass(frozen=True)
class Rule:
    """A verdict for a host, its subdomains and all paths that begin with `path`."""

    host: str
    path: str
    allow: bool


def host(url: Column) -> Column:
    """What follows the first "://" up to "/", "?", "#" or the end, A to Z in lower case; empty without "://" and for null."""
    found = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path(url: Column) -> Column:
    """What follows the host up to "?", "#" or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def read_terms(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """A vocabulary from a text file with lines such as "strict casino", "soft bonus" or "harmless adult-education".

    The result can be given to `judge` as its arguments strict, soft and harmless. Other lines are left out. The driver holds the whole list.
    """
    line = F.split(F.lower(F.trim("value")), r"\s+")
    rows = spark.read.text(path).select(F.get(line, 0).alias("kind"), F.get(line, 1).alias("term")).where("kind IN ('strict', 'soft', 'harmless') AND term != ''")
    terms: dict[str, list[str]] = {"strict": [], "soft": [], "harmless": []}
    for kind, term in rows.distinct().orderBy("kind", "term").collect():
        terms[kind].append(term)
    return terms


def _hits(url: str, terms: ahocorasick.Automaton) -> tuple[int, int]:
    """Strict hits and different soft terms in a URL, those inside harmless phrases left out."""
    text = _SEPARATOR.sub("-", url.lower())
    found = []
    for last, (term, kind) in terms.iter(text):
        first = last - len(term) + 1
        if not (first and text[first - 1].isalnum()) and not text[last + 1:last + 2].isalnum():
            found.append((first, -last, term, kind))
    strict, soft, harmless_to = 0, set(), -1
    for _, last, term, kind in sorted(found):
        if kind == "harmless":
            harmless_to = max(harmless_to, -last)
        elif -last > harmless_to:
            if kind == "strict":
                strict += 1
            else:
                soft.add(term)
    return strict, len(soft)


def judge(pages: DataFrame, rules: Sequence[Rule], url: str = "url", strict: Sequence[str] = STRICT, soft: Sequence[str] = SOFT,
          harmless: Sequence[str] = HARMLESS) -> DataFrame:
    """Add host, path, rule, strict_hits, soft_hits and verdict ("allow" or "block").

    The longest fitting rule decides; without one the vocabulary does. Null and malformed URLs have an empty host and path,
    fit no rule and are judged by the terms they contain. Repeated rows get the same verdict; no rows give none. Input columns of
    these names are replaced. A term in several lists counts as harmless before strict and strict before soft.
    """
    marked = {_SEPARATOR.sub("-", t.lower()): kind for kind, terms in (("soft", soft), ("strict", strict), ("harmless", harmless)) for t in terms}
    state: list[ahocorasick.Automaton] = []

    def run(column: pa.Array) -> list:
        if not state:
            automaton = ahocorasick.Automaton()
            for term, kind in marked.items():
                automaton.add_word(term, (term, kind))
            automaton.make_automaton()
            state.append(automaton)
        found = [_hits(u or "", state[0]) if marked else (0, 0) for u in column.to_pylist()]
        return [[a for a, _ in found], [b for _, b in found]]

    counted = arrays.with_columns(pages, [F.col(url)], pa.schema([("strict_hits", pa.int64()), ("soft_hits", pa.int64())]), run)
    split = counted.withColumns({"host": host(F.col(url)), "path": path(F.col(url))})
    by_length = sorted(rules, key=lambda r: len(r.host + r.path), reverse=True)
    fits = [((F.col("host") == r.host) | F.col("host").endswith("." + r.host)) & F.col("path").startswith(r.path) for r in by_length]
    pick = lambda values: reduce(lambda rest, x: F.when(x[0], F.lit(x[1])).otherwise(rest), reversed(list(zip(fits, values))), F.lit(None).cast("string"))
    unwanted = (F.col("strict_hits") > 0) | (F.col("soft_hits") >= SOFT_HITS)
    return (split.withColumn("rule", pick([r.host + r.path for r in by_length]))
            .withColumn("verdict", F.coalesce(pick(["allow" if r.allow else "block" for r in by_length]), F.when(unwanted, "block").otherwise("allow"))))
