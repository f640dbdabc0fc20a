"""Quality rules for documents: word-count and repetition limits, then perplexity bands of an n-gram model.

The language model is a modified Kneser-Ney model of character n-grams, one for each language. Spark counts the
n-grams of all documents, and those of every lower order, their contexts and discounts from these counts. Scoring tasks
hold a model of up to MOST_HELD n-grams of an order whole, in arrays sorted by hash. Of a larger one they hold the frequent
n-grams, and Spark joins the texts' other n-grams with the counts, so that every n-gram has its exact probability however
large the corpus is. Characters rather than words keep the model useful where most words are rare.
A document is rejected when its perplexity is outside its language's band: above it lies text unlike the language
(symbols between words, table debris, shouting), below it text that says the same few things again and again.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tripmart.llm import arrays
from tripmart.llm.components import checkpointed

#: Characters in an n-gram: four UTF-16 units fill 64 bits.
ORDER = 4
UNITS = 1 << 16
#: N-grams of an order, over all languages, that a scoring task holds at most; it gets the others that its texts need from a join.
MOST_HELD = 1 << 19
#: N-grams that a task holds before it counts them.
_HELD = 1 << 20
#: Words that a document needs at least, and the largest share (in percent) of its words in repeated 3-word windows.
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
#: The perplexity band of a language: its median log perplexity, less and more these multiples of the distance
#: between the median and the quartile on that side; at least LEAST_SPREAD is taken for that distance.
BAND = (6.0, 6.0)
LEAST_SPREAD = 0.02
#: Characters in a passage that may be of another language than its document.
PASSAGE = 40

MEASURES = pa.schema([("n_words", pa.int64()), ("word_chars", pa.int64()), ("n_symbols", pa.int64()),
                      ("n_dup_lines", pa.int64()), ("n_repeat_words", pa.int64())])


def _unit_classes() -> tuple[np.ndarray, np.ndarray]:
    """UTF-16 unit to the unit that it counts as, and which of those count once in a row.

    White space, digits, symbols and other ASCII punctuation are one unit each; letters keep their case.
    """
    counts_as = np.arange(UNITS, dtype=np.uint16)
    counts_as[1:128] = ord("-")
    for first, last in ("AZ", "az"):
        counts_as[ord(first):ord(last) + 1] = np.arange(ord(first), ord(last) + 1)
    for members, unit in ((" \t\n\v\f\r\x85\xa0\u2028\u2029\u3000", " "), ("0123456789", "0"), ("#*$%&|<>", "#"), ("!?", "!"), (".", "."), (",", ",")):
        counts_as[[ord(c) for c in members]] = ord(unit)
    once = np.zeros(UNITS, bool)
    once[[ord(c) for c in " 0#!.,-"]] = True
    return counts_as, once


_COUNTS_AS, _ONCE = _unit_classes()
_SYMBOL = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])


def measure(column: pa.Array) -> list[np.ndarray]:
    """MEASURES of every text: words, their code points, symbols, repeated lines, words in repeated 3-word windows."""
    parts = [_measure(texts) for texts in arrays.slices(column)]
    return [np.concatenate(x) for x in zip(*parts)] if parts else [np.zeros(0, np.int64)] * len(MEASURES)


def _later(docs: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which entries equal an earlier one of their document."""
    order = np.lexsort((hashes, docs))
    later = np.zeros(len(docs), bool)
    later[order[1:]] = (docs[order][1:] == docs[order][:-1]) & (hashes[order][1:] == hashes[order][:-1])
    return later


def _seen_twice(docs: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which entries occur more than once in their document; docs ascends."""
    twice = np.zeros(len(docs), bool)
    edges = np.flatnonzero(np.diff(docs, prepend=-1, append=-1)).tolist()
    for begin, end in zip(edges[:-1], edges[1:]):
        own = np.sort(hashes[begin:end])
        repeated = own[1:][own[1:] == own[:-1]]
        if len(repeated):
            twice[begin:end] = np.isin(hashes[begin:end], repeated)
    return twice


def _measure(texts: arrays.Texts) -> list[np.ndarray]:
    words = arrays.tokens(texts)
    in_word = arrays.looked_up(texts.data, arrays.WORDS) == 1
    lines = arrays.tokens(texts, arrays.LINES)
    letters = np.concatenate([[0], np.cumsum(in_word)])
    worded = letters[lines.ends] > letters[lines.starts]
    later = _later(lines.docs[worded], lines.hashes[worded])
    trigrams, first = arrays.windows(words, 3)
    twice = _seen_twice(words.docs[first], trigrams)
    covered = np.zeros(len(words.docs) + 2, bool)
    for step in range(3):
        covered[first[twice] + step] = True
    n = len(texts)
    return [np.bincount(words.docs, minlength=n),
            texts.count(in_word & ((texts.data & 0xC0) != 0x80)),
            texts.count(arrays.looked_up(texts.data, _SYMBOL)),
            np.bincount(lines.docs[worded][later], minlength=n),
            np.bincount(words.docs[covered[:len(words.docs)]], minlength=n)]


def _language(column):
    """Two- or three-letter language code in lower case; anything else shares one model."""
    code = F.lower(F.regexp_extract(column.cast("string"), "^([A-Za-z]{2,3})([-_]|$)", 1))
    return F.when(F.length(code) > 0, code).otherwise(F.lit("other"))


def _grams(texts: arrays.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Packed n-grams of every document, one for each character and the three before it, and their offsets by document.

    A text begins after three zero units. A run of white space, digits or punctuation counts once, so that "$$$" cannot
    hide behind its own predictability.
    """
    places, content = texts.offsets.tolist(), texts.data.tobytes()
    before = bytes(2 * (ORDER - 1))
    parts = [before + content[a:b].decode("utf-8", "replace").encode("utf-16-le") for a, b in zip(places[:-1], places[1:])]
    units = _COUNTS_AS[np.frombuffer(b"".join(parts), np.uint16)]
    kept = ~_ONCE[units]
    kept[1:] |= units[1:] != units[:-1]
    starts = np.cumsum([0, *(len(p) // 2 for p in parts)])
    ends = np.concatenate([[0], np.cumsum(kept)])[starts]
    units = units[kept].astype(np.uint64)
    packed = units[:-3] << np.uint64(48) | units[1:-2] << np.uint64(32) | units[2:-1] << np.uint64(16) | units[3:]
    inside = np.ones(len(packed), bool)
    inside[(ends[1:-1, None] - np.arange(1, ORDER)).ravel()] = False
    return packed[inside], ends - (ORDER - 1) * np.arange(len(ends))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-gram counts of parts of a partition by language."""
    held: dict[str, list[np.ndarray]] = {}

    def flush() -> Iterator[pa.RecordBatch]:
        for language, parts in held.items():
            grams, counts = np.unique(np.concatenate(parts), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array([language]).take(pa.array(np.zeros(len(grams), np.int32))), pa.array(grams.view(np.int64)),
                                              pa.array(counts, pa.int64())], names=["language", "gram", "n"])
        held.clear()

    size = 0
    for batch in batches:
        languages = np.array(batch.column(0).to_pylist(), object)
        for texts in arrays.slices(batch.column(1)):
            grams, offsets = _grams(texts)
            own = languages[texts.first:texts.first + len(texts)]
            for language in dict.fromkeys(own):
                held.setdefault(language, []).append(grams[np.repeat(own == language, np.diff(offsets))])
            size += len(grams)
            if size > _HELD:
                yield from flush()
                size = 0
    yield from flush()


def _orders(counts: DataFrame) -> DataFrame:
    """N-grams of all orders (column `size`). A shorter one counts the different characters that it follows, not its occurrences."""
    found = [counts.select("language", F.lit(ORDER).alias("size"), "gram", "n")]
    for size in range(ORDER - 1, 0, -1):
        end = F.col("gram").bitwiseAND(F.lit((1 << 16 * size) - 1))
        found.append(found[-1].groupBy("language", F.lit(size).alias("size"), end.alias("gram")).agg(F.count(F.lit(1)).alias("n")))
    out = found[0]
    for other in found[1:]:
        out = out.unionByName(other)
    return out


def _discounted(grams: DataFrame) -> DataFrame:
    """Add `taken`: what an n-gram's count gives to shorter n-grams.

    The discounts for counts of one, two and more follow from how many n-grams were seen one to four times.
    They are broadcast: four rows for each language, of which there are at most 26**2 + 26**3 + 1.
    """
    seen = [F.count_if(F.col("n") == k).alias(f"n{k}") for k in range(1, 5)]
    n1, n2, n3, n4 = (F.col(f"n{k}") for k in range(1, 5))
    y = F.try_divide(n1, n1 + 2 * n2)
    exact = [k - (k + 1) * y * F.try_divide(more, less) for k, less, more in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
    discounts = F.when(F.least(n1, n2, n3, n4) > 0, F.array(*(F.greatest(d, F.lit(0.0)) for d in exact))).otherwise(F.array(*map(F.lit, (0.5, 0.75, 0.9))))
    rules = grams.groupBy("language", "size").agg(*seen).select("language", "size", discounts.alias("discounts"))
    taken = F.get("discounts", (F.least("n", F.lit(3)) - 1).cast("int"))
    return grams.join(F.broadcast(rules), ["language", "size"]).select("language", "size", "gram", "n", taken.alias("taken"))


@dataclass(frozen=True)
class Counts:
    """N-grams of all orders with their counts and discounts, and the sums of both for the contexts that they follow."""

    grams: DataFrame
    contexts: DataFrame

    def logs(self, wanted: DataFrame) -> DataFrame:
        """Add `log` to rows (language, gram): the log probability of the last unit of each n-gram after the units before it."""
        out = wanted.select("language", "gram", F.lit(0.0).alias("p"), F.lit(1.0).alias("left"))
        for size in range(ORDER, 0, -1):
            own = self.grams.where(F.col("size") == size).select("language", F.col("gram").alias("end"), (F.col("n") - F.col("taken")).alias("rest"))
            before = self.contexts.where(F.col("size") == size).select("language", F.col("gram").alias("context"), "total", "taken")
            end = F.col("gram").bitwiseAND(F.lit((1 << 16 * size) - 1 if size < ORDER else -1))
            out = out.withColumns({"end": end, "context": F.shiftrightunsigned(end, 16)}).join(own, ["language", "end"], "left")
            out = out.join(F.broadcast(before) if size == 1 else before, ["language", "context"], "left").select(
                "language", "gram", (F.col("p") + F.col("left") * F.coalesce(F.col("rest") / F.col("total"), F.lit(0.0))).alias("p"),
                (F.col("left") * F.greatest(F.coalesce(F.col("taken") / F.col("total"), F.lit(1.0)), F.lit(1e-9))).alias("left"))
        return out.select("language", "gram", F.log(F.col("p") + F.col("left") / UNITS).alias("log"))


class HashArray:
    """A number for each of some packed n-grams, in the order of their hashes; the first bits of a hash tell where to look."""

    def __init__(self, grams: np.ndarray, values: np.ndarray):
        hashes = arrays.mix(grams)
        order = np.argsort(hashes)
        self.keys = np.append(hashes[order], np.uint64(2 ** 64 - 1))
        self.values = np.append(values[order], np.nan).astype(np.float32)
        bits = len(grams).bit_length() + 1  # two to four places for each n-gram, so that most are found at once
        self.shift = np.uint64(64 - bits)
        self.starts = np.searchsorted(self.keys, np.arange(1 << bits, dtype=np.uint64) << self.shift).astype(np.int32)

    def find(self, grams: np.ndarray) -> np.ndarray:
        """The numbers of n-grams; NaN for those that aren't there."""
        wanted = arrays.mix(grams)
        at = self.starts[wanted >> self.shift]
        keys = self.keys[at]
        behind = np.flatnonzero(keys < wanted)
        while len(behind):
            at[behind] += 1
            keys[behind] = self.keys[at[behind]]
            behind = behind[keys[behind] < wanted[behind]]
        return np.where(keys == wanted, self.values[at], np.float32(np.nan))


class LanguageModel:
    """Log probabilities of n-grams of each order, and the log shares that contexts leave to the next lower order."""

    def __init__(self, kept: dict[int, tuple[np.ndarray, np.ndarray]], contexts: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]):
        """kept: n-grams and their counts less the discounts; contexts: n-grams, counts and discounts of all that follows them."""
        self.grams: list[HashArray] = []
        self.left: list[HashArray] = []
        none = np.zeros(0, np.uint64), np.zeros(0), np.zeros(0)
        for size in range(1, ORDER + 1):
            grams, counts = kept.get(size, none[:2])
            before, totals, taken = contexts.get(size, none)
            self.left.append(HashArray(before, np.log(np.maximum(taken / totals, 1e-9))))
            own = counts / HashArray(before, totals).find(grams >> np.uint64(16))
            lower = np.exp(self.left[-1].find(grams >> np.uint64(16)) + self.logs(grams, size - 1))
            self.grams.append(HashArray(grams, np.log(own + lower)))

    def logs(self, grams: np.ndarray, size: int = ORDER) -> np.ndarray:
        """Log probability of the last unit of each n-gram after the size - 1 units before it."""
        out = np.zeros(len(grams), np.float32)
        left = np.arange(len(grams))
        for k in range(size, 0, -1):
            own = grams[left] & np.uint64((1 << 16 * k) - 1)
            found = self.grams[k - 1].find(own)
            missing = np.isnan(found)
            out[left] += np.where(missing, np.float32(0), found)
            left = left[missing]
            share = self.left[k - 1].find(own[missing] >> np.uint64(16))
            out[left] += np.where(np.isnan(share), np.float32(0), share)  # an unknown context leaves all to the next order
        out[left] -= np.float32(np.log(UNITS))
        return out


class FrequentGrams:
    """Log probabilities of a language's frequent n-grams; NaN for all others."""

    def __init__(self, grams: np.ndarray, logs: np.ndarray):
        self.held = HashArray(grams, logs)

    def logs(self, grams: np.ndarray) -> np.ndarray:
        return self.held.find(grams)


def _joined(rest: pa.Array | None) -> dict[str, HashArray]:
    """Log probabilities that a join has found for the n-grams of some texts, by language."""
    if rest is None:
        return {}
    rows = rest.flatten()
    names = rows.field("language").dictionary_encode()
    codes, grams, logs = names.indices.to_numpy(), rows.field("gram").to_numpy().view(np.uint64), rows.field("log").to_numpy()
    return {name: HashArray(grams[codes == i], logs[codes == i]) for i, name in enumerate(names.dictionary.to_pylist())}


@dataclass(frozen=True)
class Model:
    """Per language: its n-gram model; then lower edge, median and upper edge of its band.

    `counts` is there if the languages hold frequent n-grams only; the others' probabilities come from it.
    """

    languages: dict[str, LanguageModel | FrequentGrams]
    bands: dict[str, tuple[float, float, float]]
    counts: Counts | None = None

    def shared(self, docs: DataFrame):
        """What tasks need of the model, as a broadcast variable."""
        return docs.sparkSession.sparkContext.broadcast(replace(self, counts=None))

    def logs(self, language: str, grams: np.ndarray, joined: dict[str, HashArray]) -> np.ndarray:
        """Log probabilities of n-grams in a language; NaN for those that are neither held nor joined."""
        out = self.languages[language].logs(grams)
        if language in joined:
            missing = np.isnan(out)
            out[missing] = joined[language].find(grams[missing])
        return out

    def score(self, languages: pa.Array, column: pa.Array, rest: pa.Array | None = None, abroad: bool = True) -> tuple[np.ndarray, np.ndarray]:
        """Log perplexity of each text under its language, and that with passages in other languages scored as such (if `abroad`).

        NaN for empty texts and where a language has no model. `rest` has the n-grams of the texts that the model doesn't hold.
        """
        joined = _joined(rest)
        names = np.array(languages.to_pylist(), object)
        own, fitted = np.full(len(names), np.nan), np.full(len(names), np.nan)
        for texts in arrays.slices(column):
            grams, offsets = _grams(texts)
            sizes = np.diff(offsets)
            here = names[texts.first:texts.first + len(texts)]
            lost = np.full(len(grams), np.nan)
            for language in dict.fromkeys(here):
                if language in self.languages:
                    chosen = np.repeat(here == language, sizes)
                    lost[chosen] = -self.logs(language, grams[chosen], joined)
            for i in np.flatnonzero(sizes):
                own[texts.first + i] = fitted[texts.first + i] = lost[offsets[i]:offsets[i + 1]].mean()
                _, middle, high = self.bands.get(here[i], (0, 0, np.inf))
                if abroad and own[texts.first + i] > high:
                    fitted[texts.first + i] = middle + self._best_fit(grams[offsets[i]:offsets[i + 1]], joined)
        return own, fitted

    def _best_fit(self, grams: np.ndarray, joined: dict[str, HashArray]) -> float:
        """Mean over short passages of the distance to the median of the language that fits each best."""
        starts = np.arange(0, len(grams), PASSAGE)
        sizes = np.diff(np.append(starts, len(grams)))
        best = np.full(len(starts), np.inf)
        for language, (_, middle, _) in self.bands.items():
            best = np.minimum(best, np.add.reduceat(-self.logs(language, grams, joined).astype(float), starts) - sizes * middle)
        return float(best.sum() / len(grams))


def _by_language(rows: pa.Table) -> dict[str, dict[int, tuple[np.ndarray, ...]]]:
    """Columns after the first two, by language and size; n-grams as unsigned numbers."""
    out: dict[str, dict[int, tuple[np.ndarray, ...]]] = {}
    for (language, size), own in rows.to_pandas().groupby(["language", "size"]):
        out.setdefault(language, {})[size] = (own["gram"].to_numpy().astype(np.int64).view(np.uint64), *(own[c].to_numpy(float) for c in own.columns[3:]))
    return out


def _with_rest(docs: DataFrame, model: Model, text: Column, language: Column, abroad: bool) -> DataFrame:
    """Add `_rest`: the n-grams of each text that the model doesn't hold, with their log probabilities.

    They are those of the text's own language and, if `abroad`, of all languages where the text is above its band.
    Equal texts share one look-up.
    """
    docs = docs.withColumns({"_language": language, "_key": F.xxhash64(language, text)})
    shared = model.shared(docs)

    def added(rows: DataFrame, others: bool) -> DataFrame:
        def missing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held = shared.value
            for batch in batches:
                keys, names = batch.column(0).to_numpy(), batch.column(1).to_pylist()
                if others:
                    own = held.score(batch.column(1), batch.column(2), batch.column(3), abroad=False)[0]
                for texts in arrays.slices(batch.column(2)):
                    grams, offsets = _grams(texts)
                    for i in np.flatnonzero(np.diff(offsets)):
                        name = names[texts.first + i]
                        if others and not own[texts.first + i] > held.bands.get(name, (0, 0, np.inf))[2]:
                            continue
                        found = np.unique(grams[offsets[i]:offsets[i + 1]])
                        for wanted in held.bands if others else held.languages.keys() & {name}:
                            lacking = found[np.isnan(held.languages[wanted].logs(found))].view(np.int64)
                            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(lacking), keys[texts.first + i])), pa.array([wanted] * len(lacking), pa.string()),
                                                              pa.array(lacking)], names=["_key", "language", "gram"])

        asked = checkpointed(rows.mapInArrow(missing, "_key long, language string, gram long").distinct())
        logs = model.counts.logs(asked.select("language", "gram").distinct())
        found = asked.join(logs, ["language", "gram"]).groupBy("_key").agg(F.collect_list(F.struct("language", "gram", "log")).alias("_rest"))
        return checkpointed(found)

    rest = added(docs.select("_key", "_language", text), False)
    if abroad:
        own = docs.join(rest, "_key", "left")
        more = added(own.select("_key", "_language", text, "_rest"), True).withColumnRenamed("_rest", "_more")
        none = F.array().cast(rest.schema["_rest"].dataType)
        rest = rest.join(more, "_key", "full").select("_key", F.concat(F.coalesce("_rest", none), F.coalesce("_more", none)).alias("_rest"))
    return docs.join(rest, "_key", "left").drop("_key", "_language")


def _model(counts: Counts) -> Model:
    """The n-gram models of all languages, without bands. The driver gets at most MOST_HELD n-grams of each order and as many contexts."""
    orders = {r["size"]: r for r in counts.grams.groupBy("size").agg(F.count(F.lit(1)).alias("grams"), F.sum("n").alias("total")).collect()}
    if all(r.grams <= MOST_HELD for r in orders.values()):
        after = _by_language(counts.contexts.toArrow())
        kept = counts.grams.select("language", "size", "gram", (F.col("n") - F.col("taken")).alias("rest"))
        return Model({name: LanguageModel(own, after[name]) for name, own in _by_language(kept.toArrow()).items()}, {})
    counts = Counts(checkpointed(counts.grams), checkpointed(counts.contexts))
    # No more than MOST_HELD n-grams can each make up one in MOST_HELD.
    frequent = counts.grams.where((F.col("size") == ORDER) & (F.col("n") >= orders[ORDER].total / MOST_HELD))
    held = _by_language(counts.logs(frequent).select("language", F.lit(ORDER).alias("size"), "gram", "log").toArrow())
    none = {ORDER: (np.zeros(0, np.uint64), np.zeros(0))}
    names = [r.language for r in counts.grams.select("language").distinct().collect()]
    return Model({name: FrequentGrams(*held.get(name, none)[ORDER]) for name in names}, {}, counts)


def fit(docs: DataFrame, text: str = "text", language: str = "lang") -> Model:
    """Count the n-grams of all documents, fit a model for each language and place its perplexity band.

    Counts are stored in the checkpoint folder.
    """
    source = docs.select(_language(docs[language]).alias("language"), docs[text].cast("string").alias("text"))
    counts = checkpointed(source.mapInArrow(_count, "language string, gram long, n long").groupBy("language", "gram").agg(F.sum("n").alias("n")))
    grams = _discounted(checkpointed(_orders(counts)))
    contexts = (grams.groupBy("language", "size", F.shiftrightunsigned("gram", 16).alias("gram"))
                .agg(F.sum("n").alias("total"), F.sum("taken").alias("taken")))
    model = _model(Counts(grams, contexts))
    shared = model.shared(docs)
    if model.counts:
        source = _with_rest(source, model, F.col("text"), F.col("language"), abroad=False)

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.concatenate([np.bincount(arrays.tokens(t).docs, minlength=len(t)) for t in arrays.slices(batch.column(1))] or [[]])
            found = shared.value.score(*batch.columns, abroad=False)[0]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found)], names=["language", "score"]).filter(
                pa.array((sizes >= LEAST_WORDS) & ~np.isnan(found)))

    # Counts of rounded scores keep the state small and, unlike an approximate percentile, do not depend on the order of the rows.
    rounded = source.mapInArrow(scores, "language string, score double").groupBy("language", F.round("score", 4).alias("score")).agg(F.count(F.lit(1)).alias("n"))
    quartiles = rounded.groupBy("language").agg(F.percentile("score", [0.25, 0.5, 0.75], F.col("n")).alias("q")).collect()
    bands = {r.language: (r.q[1] - BAND[0] * max(r.q[1] - r.q[0], LEAST_SPREAD), r.q[1],
                          r.q[1] + BAND[1] * max(r.q[2] - r.q[1], LEAST_SPREAD)) for r in quartiles}
    return replace(model, bands=bands)


def judge(docs: DataFrame, model: Model, text: str = "text", language: str = "lang", drop: Sequence[str] = ()) -> DataFrame:
    """Add the measures of every document, base_failed, log_perplexity and kept.

    base_failed: fewer than LEAST_WORDS words, or too many of them in repeated 3-word windows. kept: not base_failed and
    log perplexity inside the band of the language. Null and empty texts have no words and fail. Unknown or null
    languages share a model. A language without a model, or of which no document has enough words, rejects by the base rules only.
    Repeated rows are judged alike, an empty table gives an empty one. `drop` names columns that aren't returned.
    """
    shared = model.shared(docs)
    added = pa.schema([*MEASURES, ("base_failed", pa.bool_()), ("log_perplexity", pa.float64()),
                       ("fitted_perplexity", pa.float64()), ("kept", pa.bool_())])

    def run(languages: pa.Array, texts: pa.Array, *rest: pa.Array) -> list:
        measures = measure(texts)
        words, repeated = measures[0], measures[4]
        failed = (words < LEAST_WORDS) | (100 * repeated > MOST_REPEATED_PERCENT * words)
        own, fitted = shared.value.score(languages, texts, *rest)
        low, _, high = np.array([shared.value.bands.get(x, (-np.inf, 0, np.inf)) for x in languages.to_pylist()]).reshape(-1, 3).T
        return [*measures, failed, pa.array(own, from_pandas=True), pa.array(fitted, from_pandas=True),
                ~failed & ~(fitted < low) & ~(fitted > high)]

    content = text if isinstance(docs.schema[text].dataType, StringType) else docs[text].cast("string")
    if model.counts:
        docs = _with_rest(docs, model, docs[text].cast("string"), _language(docs[language]), abroad=True)
        return arrays.with_columns(docs, [_language(docs[language]), docs[text].cast("string"), docs["_rest"]], added, run, [*drop, "_rest"])
    return arrays.with_columns(docs, [_language(docs[language]), content], added, run, drop)
