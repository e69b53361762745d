"""Find licence notices in whole texts with ordered signature rules.

Few texts mention a licence at all, so plain substrings decide which texts
and which rules come to a regular expression. Where one match lies within
another, only the wider one counts.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardloom.llm.license_rules import SIGNS, Rule, license_rules, whole_words

NOT_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Phrases that always count, and the label of each.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
_MATCH = "struct<start:int,minus_end:int,priority:int,label:string,confidence:double>"


def words(text: Column) -> Column:
    """The text's words in lower case with single blanks between them."""
    return F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), NOT_WORDS, " "))


def blanks(text: Column) -> Column:
    return F.char_length(text) - F.char_length(F.replace(text, F.lit(" "), F.lit("")))


def matches(text: Column, rule: Column) -> Column:
    """Where a rule matches: its matches lie between the pieces that splitting by it leaves."""
    found = F.regexp_extract_all(text, rule["pattern"], F.lit(0))
    steps = F.zip_with(F.slice(F.split(text, rule["pattern"], -1), F.lit(1), F.size(found)), found, lambda gap, hit: F.struct(
        F.char_length(gap).alias("gap"), F.char_length(hit).alias("size")))

    def add(done: Column, step: Column) -> Column:
        start = done["at"] + step["gap"]
        end = start + step["size"]
        match = F.struct(start.alias("start"), (-end).alias("minus_end"), rule["priority"].alias("priority"),
                         rule["label"].alias("label"), rule["confidence"].alias("confidence"))
        return F.struct(end.alias("at"), F.concat(done["matches"], F.array(match)).alias("matches"))

    none = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_MATCH}>").alias("matches"))
    return F.aggregate(steps, none, add, lambda done: done["matches"])


def outermost(found: Column) -> Column:
    """Matches that lie within no other; of equal ones, the first by priority and label."""
    def add(done: Column, match: Column) -> Column:
        inside = (F.size(done) > 0) & (F.element_at(done, -1)["minus_end"] <= match["minus_end"])
        return F.when(F.coalesce(inside, F.lit(False)), done).otherwise(F.concat(done, F.array(match)))

    return F.aggregate(F.sort_array(found), F.array().cast(f"array<{_MATCH}>"), add)


def scan_licenses(docs: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """What each row of ``docs`` says about licences.

    Columns: ``doc_id``; ``n_words``; ``n_base``, ``first_word``,
    ``last_word`` and ``base_labels`` for the places where one of ``PHRASES``
    starts; ``matches`` of the rules, with ``start``, ``minus_end`` (the end,
    negated) in the text as ``words`` gives it, and ``label``; all ``labels``,
    sorted and joined by commas; and ``score``, the confidence of the surest
    match. Null and empty texts have no words and no labels.
    """
    table = F.from_json(F.lit(json.dumps([r._asdict() for r in rules or license_rules()])),
                        "array<struct<label:string,keyword:string,pattern:string,priority:int,confidence:double>>")
    text = F.col("words")
    signs = F.lit(False)
    for sign in SIGNS:
        signs = signs | F.contains(text, F.lit(sign))
    # The first word of a phrase, where the others follow: what lies before and after gives its number.
    starts = "|".join(f"{p.split(' ', 1)[0]}(?= {p.split(' ', 1)[1]}(?![^ ]))" for p in PHRASES)
    starts = whole_words(starts)
    tried = F.filter(table, lambda r: F.contains(text, r["keyword"]))
    found = F.when(signs, outermost(F.flatten(F.transform(tried, lambda r: matches(text, r)))))
    base = F.filter(F.array(*[F.when(text.rlike(whole_words(p)), F.lit(label)) for p, label in PHRASES.items()]),
                    lambda label: label.isNotNull())
    pieces = F.when(F.contains(text, F.lit("license")), F.split(text, starts, -1))

    scanned = docs.select("doc_id", words(F.col("text")).alias("words")).select(
        "doc_id", F.when(text == "", 0).otherwise(blanks(text) + 1).cast("long").alias("n_words"),
        F.coalesce(pieces, F.array(F.lit(""))).alias("pieces"),
        F.when(F.contains(text, F.lit("license")), base).otherwise(F.array().cast("array<string>")).alias("base"),
        F.coalesce(found, F.array().cast(f"array<{_MATCH}>")).alias("matches"))
    n_base = F.size("pieces") - 1
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return scanned.select(
        "doc_id", "n_words", n_base.cast("long").alias("n_base"),
        F.when(n_base > 0, blanks(F.get("pieces", F.lit(0)))).cast("long").alias("first_word"),
        F.when(n_base > 0, F.col("n_words") - 1 - blanks(F.element_at("pieces", -1))).cast("long").alias("last_word"),
        joined(F.col("base")).alias("base_labels"),
        joined(F.concat("base", "matches.label")).alias("labels"),
        F.coalesce(F.array_max("matches.confidence"), F.lit(0.0)).alias("score"), "matches")
