"""The quality classifier, the quality rules and language identification on held-out made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import zstandard
from pyspark.sql import functions as F

from boardloom.llm import language_id, quality_classifier, quality_rules
from boardloom.llm.boosted_trees import fit

ODD = [None, "", " \n ", "word", "!" * 150_000, "a b c a b c", "x y z\nx y z\n\nx y z", "1 2 3", "# $ é ñ"]


def prose(rng, words="the sun rose over quiet hills and people walked to work before noon while birds sang".split()):
    return " ".join(rng.choice(words) + rng.choice(["", "", ""] + list("abcdefgh")) for _ in range(rng.randint(60, 200))) + "."


def junk(rng):
    return " ".join([rng.choice("buy win sale".split()).upper() + "!!!"] * rng.randint(60, 200))


def labelled(spark, n=600):
    rng = random.Random(3)
    rows = [(i, prose(rng) if i % 3 else junk(rng), int(i % 3 > 0), "en") for i in range(n)]
    return spark.createDataFrame(rows, "doc_id long, text string, quality int, lang string").repartition(4)


def test_trees_learn_a_rule_that_no_single_split_states():
    x = np.random.default_rng(0).random((3000, 3))
    y = ((x[:, 0] > 0.5) != (x[:, 1] > 0.3)).astype(float)
    trees = fit(x[:2000], y[:2000])
    assert ((trees.score(x[2000:]) > 0.5) == y[2000:]).mean() > 0.95
    assert (fit(x[:0], y[:0]).score(x[:5]) == 0.5).all()


def test_classifier_on_held_out_texts(spark):
    docs = labelled(spark)
    trees = quality_classifier.learn(docs.drop("quality"), docs.filter("doc_id < 400"))
    score = quality_classifier.scorer(spark, trees)
    rows = docs.filter("doc_id >= 400").select("quality", score(F.col("text")).alias("s")).collect()
    assert np.mean([(r["s"] >= 0.3) == r["quality"] for r in rows]) > 0.98
    odd = spark.createDataFrame([(t,) for t in ODD], "text string").select(score("text")).collect()
    assert all(0 <= r[0] <= 1 for r in odd)
    assert quality_classifier.learn(docs.limit(0).drop("quality"), docs).base == 0


def expected_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times, seen, repeated = Counter(windows), set(), 0
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated += line in seen
            seen.add(line)
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), repeated, len(covered)


def test_rule_counts(spark):
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(ODD)], "doc_id long, text string, lang string")
    rows = {r["doc_id"]: tuple(r)[2:7] for r in quality_rules.measured(docs).collect()}
    assert rows == {i: expected_counts(t) for i, t in enumerate(ODD)}
    assert quality_rules.measured(docs.limit(0)).count() == 0


def test_upper_bound_is_exact():
    # Without a rejection the bound solves (1 - p) ** n = risk.
    assert abs(quality_rules.most_likely_share(0, 100, 0.05) - (1 - 0.05 ** 0.01)) < 1e-9
    p = quality_rules.most_likely_share(3, 50, 0.01)
    from math import comb
    assert abs(sum(comb(50, k) * p ** k * (1 - p) ** (50 - k) for k in range(4)) - 0.01) < 1e-9
    assert quality_rules.most_likely_share(5, 5, 0.05) == 1


def test_cutoffs_keep_good_texts_and_need_labels(spark):
    docs = labelled(spark, 3000)
    stats = quality_rules.measured(docs).cache()
    chosen = quality_rules.cutoffs(stats, docs)
    judged = quality_rules.judge(stats, chosen).join(docs.select("doc_id", "quality"), "doc_id")
    kept = {r[0]: r[1] for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()}
    assert kept[1] > 0.95 and kept[0] < 0.05 and chosen
    assert quality_rules.cutoffs(stats, docs.limit(20)) == {}


LANGUAGES = {"aa": "ba be bi bo bu da de di do du", "bb": "ska ske ski sko sku tra tre tri tro tru"}


def test_five_hundred_good_labels_prove_a_cutoff(spark):
    rows = [(1000 * s + i, f"s{s}", 0.9 if i >= 500 else 0.0, 0.0, 0.0, 0.0, int(i < 500)) for s in range(4) for i in range(600)]
    docs = spark.createDataFrame(rows, ["doc_id", "stratum", *quality_rules.RULES, "quality"])
    found = quality_rules.cutoffs(docs.drop("quality"), docs.select("doc_id", "quality"))
    assert {key for key in found} == {(f"s{s}", "symbol_share") for s in range(4)}
    few = docs.filter("doc_id % 1000 >= 100")  # 400 good ones prove too little
    assert quality_rules.cutoffs(few.drop("quality"), few.select("doc_id", "quality")) == {}


def test_languages_on_held_out_texts(spark):
    rng = random.Random(9)
    text = lambda lang: " ".join("".join(rng.choices(LANGUAGES[lang].split(), k=3)) for _ in range(60))
    rows = [(i, text(lang), lang) for i in range(300) for lang in [("aa", "bb")[i % 3 > 1]]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    known = language_id.learn(docs.filter("doc_id < 200"))
    found = language_id.identify(docs.filter("doc_id >= 200"), known).join(docs, "doc_id").collect()
    assert list(known) == ["aa", "bb"] and np.mean([r["lang"] == r["lang_pred"] for r in found]) > 0.95
    odd = spark.createDataFrame([(i, t) for i, t in enumerate(ODD)], "doc_id long, text string")
    silent = {r[0] for r in language_id.identify(odd, known).filter("lang_pred = 'und'").collect()}
    assert silent == {i for i, t in enumerate(ODD) if not any(c.isalpha() for c in t or "")}
    assert language_id.learn(docs.limit(0)) == {}
    assert {r[1] for r in language_id.identify(odd, {}).collect()} == {"und"}


def test_shared_headers_are_not_learned_and_signs_are_no_letters(spark):
    """Every document opens with the same long notice in another language."""
    rng = random.Random(9)
    own = {"xa": "mara lotu sena piko rulan tesi".split(), "xb": "grond vach ulft brim skade wern".split()}
    notice = " ".join(rng.choice("this notice must stay with every copy of the text".split()) for _ in range(600)) + "\n"
    texts = {lang: [notice + " ".join(rng.choice(words) for _ in range(3000)) for _ in range(30)] for lang, words in own.items()}
    rows = [(i * 2 + k, text, lang) for k, (lang, found) in enumerate(texts.items()) for i, text in enumerate(found)]
    known = language_id.learn(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    share = {lang: sum(w in content.decode() for w in own[lang]) / len(own[lang]) for lang, content in known.items()}
    assert share == {"xa": 1, "xb": 1}
    odd = [" ".join(rng.choice(words) for _ in range(60)) for words in own.values()] + ["\u00bd \u00b2 \u2460", "12 _ 3", "\u4e16"]
    found = language_id.identify(spark.createDataFrame(list(enumerate(odd)), "doc_id long, text string"), known).collect()
    langs = {r["doc_id"]: r["lang_pred"] for r in found}
    assert [langs[i] for i in range(4)] == ["xa", "xb", "und", "und"] and langs[4] != "und"

    # The answer is the dictionary that a plain compressor makes the most of.
    for text in odd[:2]:
        sizes = {lang: len(zstandard.ZstdCompressor(level=language_id.LEVEL, write_content_size=False, dict_data=zstandard.ZstdCompressionDict(
            content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)).compress(text.encode())) for lang, content in known.items()}
        assert min(sizes, key=sizes.get) == langs[odd.index(text)]
