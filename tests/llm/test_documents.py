"""Document operators against brute-force readings of their rules. All texts here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tripmart.llm import decontamination, quality_classifier, quality_rules, secret_scan, similarity_join

SCHEMA = "doc_id long, text string, lang string, set_id string, kept string"
WORDS = "river stone green walk house light under paper cloud seven winter glass north table horse ocean bread silver field quiet".split()


def _prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(WORDS) for _ in range(n))


def _docs(spark, texts):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "en" if i % 2 else None, "own", "own") for i, t in enumerate(texts)], SCHEMA)


ODD = [None, "", "   \n\t ", "one", "one", "a b c", " é 日本 🎉 x", "x" * 300_000]


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()}


def test_links_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    texts = list(ODD)
    for group in range(6):
        words = _prose(group, 120).split()
        for copy in range(12):
            changed = list(words)
            for k in range(copy % 5):
                changed[(17 * copy + 23 * k) % 120] = "edited"
            texts.append(" ".join(changed))
    texts += [_prose(99, 60) + " " + _prose(200 + i, 40) for i in range(30)]
    sets = [_shingles(t) for t in texts]
    want = [sum(i != j and 10 * len(a & b) >= 8 * len(a | b) and bool(a) for j, b in enumerate(sets)) for i, a in enumerate(sets)]
    # Small buckets make the join split on further shingles and compare in blocks.
    monkeypatch.setattr(similarity_join, "BUCKET_SETS", 7)
    rows = {r["doc_id"]: r for r in similarity_join.similar_documents(_docs(spark, texts)).collect()}
    assert [rows[i]["n_links"] for i in range(len(texts))] == want
    assert all(rows[i]["class_id"] == i for i, n in enumerate(want) if not n)
    kept = [r["doc_id"] for r in similarity_join.one_of_each(_docs(spark, texts)).collect()]
    assert sorted(kept) == sorted({r["class_id"] for r in rows.values()})


def test_large_groups_of_one_template_stay_linked(spark, monkeypatch):
    texts = []
    for group in range(12):
        words = _prose(300 + group, 120).split()
        texts += [" ".join([*words[:60], f"name{copy}", *words[61:]]) for copy in range(30)]
    monkeypatch.setattr(similarity_join, "BUCKET_SETS", 20)
    rows = similarity_join.similar_documents(_docs(spark, texts)).collect()
    assert {r["doc_id"]: (r["n_links"], r["class_id"]) for r in rows} == {i: (29, i // 30 * 30) for i in range(360)}


def test_repeated_rows_and_null_ids_keep_one_document(spark):
    text = _prose(1, 80)
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, text), (3, None), (None, None)], "doc_id long, text string")
    assert sorted((r["doc_id"] or 0, r["text"]) for r in similarity_join.one_of_each(docs).collect() if r["text"]) == [(1, text)]
    assert similarity_join.one_of_each(docs).where("text IS NULL").count() == 2
    assert similarity_join.one_of_each(docs.limit(0)).count() == 0


def _measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)]


def test_quality_measures_and_bands(spark):
    texts = [*ODD, "a b c a b c\n a b c\n\n a b c\nx # $ |", *(_prose(i, 90) for i in range(60)), " ### ".join(_prose(7, 90).split()), "no no " * 60]
    docs = _docs(spark, texts)
    rows = {r["doc_id"]: r for r in quality_rules.judge(docs, quality_rules.fit(docs)).collect()}
    for i, text in enumerate(texts):
        assert [rows[i][c] for c in quality_rules.MEASURES.names] == _measures(text), i
    assert all(rows[i]["kept"] for i in range(9, 69))
    assert not any(rows[i]["kept"] for i in (*range(9), 69, 70)) and not rows[69]["base_failed"] and rows[70]["base_failed"]
    assert quality_rules.judge(docs.limit(0), quality_rules.fit(docs.limit(0))).count() == 0


def _plain_model(texts):
    """Modified Kneser-Ney by its definition, over strings; returns the probability of the last of up to four characters."""
    counts = {4: Counter(t[i:i + 4] for t in texts for i in range(len(t) - 3))}
    for size in (3, 2, 1):
        counts[size] = Counter(gram[1:] for gram in counts[size + 1])
    discounts = {}
    for size, own in counts.items():
        n = Counter(own.values())
        exact = all(n[k] for k in (1, 2, 3, 4))
        y = n[1] / (n[1] + 2 * n[2]) if exact else 0
        discounts[size] = [0, *(max(0, k - (k + 1) * y * n[k + 1] / n[k]) for k in (1, 2, 3))] if exact else [0, 0.5, 0.75, 0.9]

    def probability(gram):
        if not gram:
            return 1 / 65536
        follow = {g: n for g, n in counts[len(gram)].items() if g[:-1] == gram[:-1]}
        if not follow:
            return probability(gram[1:])
        taken = {g: discounts[len(gram)][min(n, 3)] for g, n in follow.items()}
        total = sum(follow.values())
        return (follow.get(gram, 0) - taken.get(gram, 0)) / total + sum(taken.values()) / total * probability(gram[1:])

    return probability


def _packed(grams):
    return np.array([int.from_bytes(g.encode("utf-16-be")) for g in grams], np.uint64)


def test_language_model_equals_its_definition(spark):
    texts = [*(_prose(i, 40) for i in range(6)), "été 日本 río", "rare zebra"]
    model = quality_rules.fit(_docs(spark, texts).withColumn("lang", F.lit("en"))).languages["en"]
    plain = _plain_model(["\0\0\0" + t for t in texts])
    grams = sorted({t[i:i + 4] for t in texts for i in range(0, len(t) - 3, 5)}) + ["qqqq", "zzst", "riv日", "\0\0\0r", "stoÿ"]
    assert np.allclose(np.exp(model.logs(_packed(grams))), [plain(g) for g in grams], rtol=1e-3)


@pytest.mark.parametrize("most_held", [1 << 19, 300])
def test_probabilities_after_a_context_sum_to_one(spark, monkeypatch, most_held):
    monkeypatch.setattr(quality_rules, "MOST_HELD", most_held)
    model = quality_rules.fit(_docs(spark, [_prose(i, 90) for i in range(20)]))
    own = model.languages["en"]
    assert all(len(held.keys) <= most_held + 1 for held in (own.grams if model.counts is None else [own.held]))
    for context in ("sto", "n g", "qqq", "\0\0\0"):
        grams = _packed([context + "\0"]) + np.arange(quality_rules.UNITS, dtype=np.uint64)
        logs = own.logs(grams).astype(float)
        if model.counts is not None:
            wanted = spark.createDataFrame(pd.DataFrame({"language": "en", "gram": grams.view(np.int64)}))
            logs = model.counts.logs(wanted).toPandas()["log"].to_numpy()
        assert abs(np.exp(logs).sum() - 1) < 1e-3, context


def test_rare_character_sequences_count_however_few_a_task_holds(spark, monkeypatch):
    """Made-up texts in two languages, one of them with a passage in the other, and a jumble of letters."""
    jumble = "".join(random.Random(5).choices("abcde ", k=3000))
    foreign = ["".join(chr(ord(c) + 0x350) if c.isalpha() else c for c in _prose(i, 90)) for i in range(100, 130)]
    texts = [*(_prose(i, 90) for i in range(30)), *foreign, f"{_prose(31, 60)} {foreign[0]}", jumble, _prose(1, 90), None, ""]
    docs = _docs(spark, texts).withColumn("lang", F.when(F.col("doc_id").between(30, 59), "el").otherwise("en"))
    whole = {r["doc_id"]: r for r in quality_rules.judge(docs, quality_rules.fit(docs)).collect()}
    monkeypatch.setattr(quality_rules, "MOST_HELD", 100)
    model = quality_rules.fit(docs)
    rows = quality_rules.judge(docs, model)
    assert model.counts is not None and rows.columns == [*docs.drop("kept").columns, *quality_rules.MEASURES.names, "base_failed", "log_perplexity", "fitted_perplexity", "kept"]
    found = {r["doc_id"]: r for r in rows.collect()}
    assert found.keys() == whole.keys()
    for i, row in whole.items():
        assert found[i]["kept"] == row["kept"], i
        for measure in ("log_perplexity", "fitted_perplexity"):
            assert found[i][measure] == (row[measure] and pytest.approx(row[measure], abs=1e-3)), (i, measure)
    assert any(row["fitted_perplexity"] != row["log_perplexity"] for row in whole.values()), "no text was compared with other languages"


def test_edited_items_are_found_and_other_documents_are_not(spark):
    items = [(i, _prose(1000 + i, 40)) for i in range(20)] + [(90, None), (91, ""), (92, "yes")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    edited = items[3][1].upper().split()
    edited[5], edited[20] = "other", "words here"
    del edited[30]
    texts = [*ODD, f"{_prose(1, 50)}, {items[2][1]}. {_prose(2, 50)}", f"{_prose(3, 70)} {', '.join(edited)}", *(_prose(i, 200) for i in range(4, 20)), "yes"]
    docs = _docs(spark, texts)
    found = {(r["doc_id"], r["item_id"]): r["score"] for r in decontamination.find(docs, benchmark).collect()}
    assert set(found) == {(8, 2), (9, 3)} and found[8, 2] == 1 and 0.7 < found[9, 3] < 1
    assert decontamination.without_leaks(docs, benchmark).count() == len(texts) - 2
    assert decontamination.find(docs, benchmark.limit(0)).count() == 0


def test_copies_with_every_sixth_word_replaced_are_found(spark):
    items = [(i, _prose(2000 + i, 42)) for i in range(10)] + [(10, _prose(2010, 8))]
    edited = [" ".join(f"other{k}" if k % 6 == 3 else w for k, w in enumerate(t.split())) for _, t in items]
    texts = [f"{_prose(3000 + i, 50)} {t} {_prose(4000 + i, 50)}" for i, t in enumerate(edited + [t for _, t in items])]
    rows = decontamination.find(_docs(spark, texts), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in rows) == [(i, i % 11) for i in range(22)]


def test_rare_keys_of_usual_length_are_found_among_names_and_paths(spark):
    # The keys are made up for this test.
    draw = random.Random(8)
    keys = ["".join(draw.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789") for _ in range(n)) for n in (32, 40) * 5]
    name = lambda: draw.choice(WORDS) + draw.choice(["", "", str(draw.randrange(100))])
    paths = ["/".join(name() for _ in range(6)) for _ in range(3000)] + ["".join(name().capitalize() for _ in range(6)) for _ in range(3000)]
    docs = _docs(spark, [f"see {t} here" for t in keys + paths])
    found = {r["doc_id"] for r in secret_scan.scan(docs.drop("secrets"), secret_scan.limits(docs)).where("size(secrets) > 0").collect()}
    assert len(found & set(range(10))) >= 9 and not found - set(range(10))


def test_known_and_random_secrets(spark):
    digest = hashlib.sha256(b"made up").hexdigest()
    draw = random.Random(4)
    key = "".join(draw.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/") for _ in range(64))
    texts = [*ODD, f"é🎉 API_KEY = '{digest[:30]}' and token=token: abcdefgh", "x AKIA" + "Q7" * 9 + " y", f"see {key} here",
             "the-long-and-winding-road-to-the-old-house-by-the-sea", "donaudampfschifffahrtsgesellschaftskapitaen"]
    docs = _docs(spark, texts * 3).withColumn("doc_id", F.monotonically_increasing_id()).withColumn("secrets", F.lit("clash"))
    rows = [(r["text"], r["s"]) for r in secret_scan.scan(docs, secret_scan.limits(docs)).select("text", secret_scan.listed(F.col("secrets")).alias("s")).collect()]
    found = dict(rows)
    assert found[texts[8]] == "assign:3:44,hex:14:44" and found[texts[9]] == "access:2:24" and found[texts[10]] == "random:4:68"
    assert not any(s for t, s in rows if t not in texts[8:11])
    clean = dict(zip((r["text"] for r in docs.collect()), (r["text"] for r in secret_scan.redact(docs).collect())))
    assert clean[texts[10]] == "see [SECRET] here" and clean[texts[9]] == "x [SECRET] y" and clean[None] is None and clean[texts[7]] == texts[7]


def test_classifier_ranks_held_out_documents(spark):
    good, bad = [_prose(i, 60) for i in range(150)], [" !! ".join(_prose(i, 60).upper().split()) for i in range(150)]
    docs = _docs(spark, [t for pair in zip(good, bad) for t in pair] + ODD)
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(0, 200)] + [(None, 1), (5000, 0)], "doc_id long, quality int")
    model = quality_classifier.fit(docs, labels)
    scores = {r["doc_id"]: r["score"] for r in quality_classifier.score(docs, *model).collect()}
    assert len(scores) == 308 and all(0 <= s <= 1 for s in scores.values())
    assert min(scores[i] for i in range(200, 300, 2)) > max(scores[i] for i in range(201, 300, 2))
    with pytest.raises(ValueError):
        quality_classifier.fit(docs, labels.limit(0))
