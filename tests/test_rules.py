"""Title rules, text cleaning and skill patterns on hand-made rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from boardloom.functions.regex import guard_literals, to_java
from boardloom.functions.text import html_to_text, strip_unicode_spaces
from boardloom.operators.classify import title_labels
from boardloom.operators.skills import match_skills

# Made-up titles: (title, seniority, leadership, family); surprising answers
# are intended.
TITLES = [
    ("Senior Data Engineer", "senior", False, "data engineering"),
    ("Data Analyst I", "entry", False, "analytics"),
    ("Software Engineer II", "mid", False, "software engineering"),
    ("Engineering Manager I", "unspecified", True, "other"),
    ("Sr. Analytics Engineer", "senior", False, "analytics engineering"),
    ("Machine Learning Engineer Intern", "intern", False, "ml engineering"),
    ("Staff Research Scientist", "staff+", False, "research"),
    ("Principal Data Scientist", "staff+", False, "data science"),
    ("Junior Business Intelligence Developer", "entry", False, "analytics"),
    ("Solutions Architect", "unspecified", False, "solutions engineering"),
    ("Technical Account Manager", "unspecified", False, "customer success"),
    ("Software Engineer, Security", "unspecified", False, "security"),
    ("Site Reliability Engineer 3", "mid", False, "infrastructure"),
    ("Full-Stack Engineer IV", "unspecified", False, "software engineering"),
    ("Senior Product Manager", "senior", False, "product"),
    ("Director, Product Management", "executive", True, "product"),
    ("Product Designer, New Grad", "entry", False, "design"),
    ("Salesforce Administrator", "unspecified", False, "sales"),
    ("HR Generalist", "unspecified", False, "people"),
    ("Head of Brand", "executive", True, "marketing"),
    ("Associate General Counsel", "entry", False, "legal"),
    ("Internal Audit Lead", "senior", False, "finance"),
    ("Chief of Staff", "executive", True, "operations"),
    ("Network Engineer", "unspecified", False, "software engineering"),
    # Odd rows: NULL, accents next to a word, upper case, a no-break space.
    (None, "unspecified", None, "other"),
    ("Sénior Engineer", "unspecified", False, "software engineering"),
    ("DATA ENGINEER", "unspecified", False, "data engineering"),
    ("senior engineer", "senior", False, "software engineering"),
]


def test_title_labels(spark):
    df = spark.createDataFrame([(t,) for t, *_ in TITLES], "title string")
    got = {r["title"]: (r["seniority_band"], r["is_people_leadership"], r["job_family"])
           for r in title_labels(df).collect()}
    for title, band, lead, family in TITLES:
        assert got[title] == (band, lead, family), title


# Made-up description fragments and their cleaned text.
CLEAN = [
    ("&lt;p&gt;a&lt;/p&gt;&lt;p&gt;b&lt;/p&gt;", "a b"),
    ("it&#39;s&nbsp;&quot;ok&quot;", "it's \"ok\""),
    ("R&amp;amp;D&amp;nbsp;lab", "R&amp;D&nbsp;lab"),
    ("1 &lt; 2 and 3 &gt; 2", "1 2"),
    ("<script>track(0)</script>hi", "track(0) hi"),
    ("&lt;br&gt;", None),
    ("a <b\nc> d", "a d"),
    ("tab\there\r\n\fend  ", "tab here end"),
    ("x < y", "x < y"),
    (None, None),
]


def test_html_to_text(spark):
    df = spark.createDataFrame(CLEAN, "raw string, want string")
    for r in df.select("want", html_to_text("raw").alias("got")).collect():
        assert r["got"] == r["want"]


def test_strip_unicode_spaces(spark):
    rows = [("  a  b　", "a  b"), ("\ta\n", "\ta\n"), ("x \n", "x \n")]
    df = spark.createDataFrame(rows, "raw string, want string")
    for r in df.select("want", strip_unicode_spaces("raw").alias("got")).collect():
        assert r["got"] == r["want"]


# Made-up description texts and the skills they name.
SKILL_CASES = [
    ("Python, R, SQL", {"Python", "R", "SQL"}),
    ("R&D; excel at writing", set()),
    ("JavaScript and PostgreSQL", {"JavaScript", "PostgreSQL"}),
    ("SQL Server", {"SQL", "SQL Server"}),
    ("go far with k8s", {"Kubernetes"}),
    ("see example.net", {"C#"}),
    ("Java and Excel, daily", {"Java", "Excel"}),
    ("java script", set()),
    ("déjàpython", {"Python"}),
    ("résumé in r\n", set()),
    ("résumé in r", {"R"}),
]


@pytest.fixture(scope="module")
def taxonomy(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/sf0.001/skills.parquet")


def test_skill_cases(spark, taxonomy):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(SKILL_CASES)],
                               "id int, description_text string")
    got: dict[int, set] = {i: set() for i in range(len(SKILL_CASES))}
    for r in match_skills(df, taxonomy).collect():
        got[r["id"]].add(r["skill"])
    for i, (text, want) in enumerate(SKILL_CASES):
        assert got[i] == want, text


def test_uppercase_pattern_never_matches(spark):
    tax = spark.createDataFrame([("DAX", "language", r"\bDAX\b", "high")],
                                "skill string, category string, pattern string, confidence string")
    df = spark.createDataFrame([(1, "DAX and dax")], "id int, description_text string")
    assert match_skills(df, tax).count() == 0


def test_guard_literals_are_required():
    cases = {
        r"\bpython\d?\b": ["python"], r"c#|\.net\b": [".net", "c#"], r"\bdata modell?ing\b": ["data model"],
        r"(^|[ ,/(])r([ ,/).]|$)": ["r"], r"a+b": ["b"], r"(?i)abc": None, r"(a|b)": None,
    }
    for pattern, want in cases.items():
        assert guard_literals(pattern) == want, pattern


def test_java_dialect_boundaries(spark):
    pats = [(r"\bpython\b", "ñpython", True), (r"\bpython\b", "_python", False), (r"\bpython\b", "x python.", True),
            (r"end$", "the end\n", False), (r"end$", "the end", True), (r"a.b", "a\rb", True),
            (r"a.b", "a\nb", False), (r"a\sb", "a\u000bb", False), (r"a\sb", "a\tb", True)]
    df = spark.createDataFrame([(to_java(p), t, w) for p, t, w in pats], "p string, t string, w boolean")
    for r in df.select("w", F.expr("t rlike p").alias("got")).collect():
        assert r["got"] == r["w"]


def test_patterns_apply_as_written_at_any_number(spark):
    patterns = [r"\x63afe", r"[[(]r\b", r"\pL+caf", "nothing"] + [f"word{i}x" for i in range(300)]
    taxonomy = [{"skill": p, "category": "c", "pattern": p, "confidence": "high"} for p in patterns]
    texts = spark.createDataFrame([(1, "a cafe (r decaf word299x")], "id int, description_text string")
    found = match_skills(texts, taxonomy)
    assert {r["skill"] for r in found.collect()} == {r"\x63afe", r"[[(]r\b", r"\pL+caf", "word299x"}
    assert found._jdf.queryExecution().executedPlan().toString().count("Generate") == 1
