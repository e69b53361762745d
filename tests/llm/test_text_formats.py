"""Licence notices and chat formatting against plain Python."""

from __future__ import annotations

import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from boardloom.llm.chat_format import format_chats, learned_text, read_turns
from boardloom.llm.license_rules import SIGNS, TEXTS, license_rules
from boardloom.llm.license_scan import scan_licenses

# Notices made up for the test.
NOTICES = {
    "Released under the MIT License.": "mit",
    "This is licensed under the GNU General Public License, version 3.": "gpl,gpl-3.0",
    "the GNU Affero General Public License v3": "agpl-3.0,gpl",
    "Apache License, Version 2.0 or MIT license": "apache,apache-2.0,mit",
    "SPDX-License-Identifier: BSD-3-Clause": "bsd-3-clause",
    "Licensed under CC BY-NC 4.0.": "cc-by-nc",
    "This program is GPLv3.": "gpl", "offered under the LGPL 2.1": "lgpl", "dual BSD 3-Clause / CC0": "bsd-3-clause,cc0-1.0",
    "It uses the Expat license.": "mit", "Shared under CC BY-SA": "cc-by-sa", "CC by mail, please": "",
    "permit licenses, summit license": "", "": "", "no notice": "",
}


def test_license_labels(spark):
    docs = spark.createDataFrame([(t, t, "x") for t in NOTICES], "doc_id string, text string, labels string")
    assert {r["doc_id"]: r["labels"] for r in scan_licenses(docs).collect()} == NOTICES
    assert scan_licenses(docs.limit(0)).count() == 0 and len(license_rules()) > 200


# Wordings that authors and licences use.
WORDINGS = {
    "This work is licensed under a Creative Commons Attribution 4.0 International License.": "cc-by",
    "Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Unported License": "cc-by-nc-sa",
    "Creative Commons Attribution-NoDerivatives 4.0": "cc-by-nd",
    "https://creativecommons.org/licenses/by-sa/4.0/": "cc-by-sa",
    "The code is licensed under MIT.": "mit", "an MIT-licensed library": "mit", "MIT licence": "mit",
    "released under the BSD": "bsd", "Apache Licence, Version 2.0": "apache-2.0",
    "GNU General Public Licence": "gpl", "GNU Lesser General Public Licence v2.1": "lgpl-2.1",
    "available under the terms of the EPL-2.0": "epl-2.0", "Apple Public Source License 2.0": "apsl-2.0",
    "This library is free software; you can use it under the same terms as Perl itself.": "artistic",
    "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed "
    'on an "AS IS" BASIS': "apache-2.0",
    "The above copyright notice and this permission notice shall be included in all copies or substantial portions of "
    "the Software.": "mit",
    "Redistributions in binary form must reproduce the above copyright notice": "bsd",
    "All advertising materials mentioning features or use of this software must display": "bsd-4-clause",
    "You should have received a copy of the GNU Lesser General Public License": "gpl,lgpl",
    "If a copy of the MPL was not distributed with this file, You can obtain one at": "mpl-2.0",
    "Sleepycat License": "sleepycat", "under MIT supervision, by licensed staff": "", "creative commons room": "",
}


def test_wordings_of_notices(spark):
    docs = spark.createDataFrame([(t, t) for t in WORDINGS], "doc_id string, text string")
    assert {r["doc_id"]: r["labels"] for r in scan_licenses(docs).collect()} == WORDINGS


@settings(max_examples=1500, deadline=None, derandomize=True, database=None)
@given(st.sampled_from(license_rules()).flatmap(lambda rule: st.tuples(st.just(rule), st.from_regex(
    re.compile(rule.pattern.removeprefix("(?<![^ ])").removesuffix("(?![^ ])"), re.ASCII), fullmatch=True))))
def test_keywords_let_every_match_pass(case):
    rule, match = case
    if rule.pattern.count(TEXTS.get(rule.label, ("", "-"))[1]):  # of a licence's sentences, another may hold the keyword
        match += " " + rule.keyword
    assert rule.keyword in match and any(sign in match for sign in SIGNS)


def test_phrase_places(spark):
    rng = random.Random(6)
    parts = ["MIT", "license", "Apache", "general", "public", "-", ".\n", "é", "İ", "mit license", "x1"]
    texts = [None, " ", "mit license " * 3000] + [" ".join(rng.choices(parts, k=40)) for _ in range(60)]
    phrases = [("mit", "license"), ("apache", "license"), ("general", "public", "license")]
    found = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for r in found:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(
            c.lower() if c.isascii() else c for c in texts[r["doc_id"]] or ""))
        at = [i for i in range(len(words)) for p in phrases if tuple(words[i:i + len(p)]) == p]
        want = (len(words), len(at), at[0] if at else None, at[-1] if at else None)
        assert (r["n_words"], r["n_base"], r["first_word"], r["last_word"]) == want


def test_chats_round_trip(spark):
    # Made-up turns that hold the template's own marks.
    pieces = ["<s>", "</s>", "[INST]", "[/INST]", "<|text|>", "\\", "<", "[", "<\\s>", "hi", "\n", "$1"]
    rng, turns = random.Random(7), []
    for conv in range(80):
        for turn in range(rng.randint(1, 6)):
            role = rng.choice(["user", "assistant", "assistant", "system", None, "[INST]"])
            turns.append((conv, turn, role, rng.choice([None, "".join(rng.choices(pieces, k=rng.randint(0, 8)))]), "x"))
    docs = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string, segments string")
    rows = format_chats(docs.repartition(5)).select(
        "conv_id", read_turns(F.col("formatted")).alias("turns"), learned_text(F.col("segments")).alias("learned")).collect()
    for r in rows:
        own = [(role or "", text or "") for conv, _, role, text, _ in turns if conv == r["conv_id"]]
        assert [tuple(t) for t in r["turns"]] == own
        assert r["learned"] == "".join(text for role, text in own if role == "assistant")
    assert len(rows) == 80 and format_chats(docs.limit(0)).count() == 0
