"""Title rules: role key, seniority band, people leadership, job family.

Rules are data. Each is (label, match kind, terms), where terms are Java
regex fragments matched against the lower-cased title and the kinds are
those of ``functions.text.word_pattern``. The first matching rule wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardloom.functions.text import NOT_BEFORE_WORD, fold_case, strip_unicode_spaces, word_pattern

# Seniority ladder, lowest to highest, then the fallback label.
SENIORITY_LADDER = ["intern", "entry", "mid", "senior", "staff+", "executive", "unspecified"]

# Seniority rules in order; the last two are level numerals.
SENIORITY_RULES = [
    ("intern", "word", ["intern", "internship"]),
    ("entry", "word", ["new grad", "university grad"]),
    ("executive", "word", ["vp", "vice president", "head of", "director", "chief"]),
    ("staff+", "word", ["principal", "staff", "distinguished", "fellow"]),
    ("senior", "word", ["senior", "sr", "sr\\.", "lead"]),
    ("entry", "word", ["junior", "jr", "jr\\.", "associate", "entry"]),
    ("mid", "word", ["ii", "iii", "2", "3"]),
    ("entry", "word", ["i", "1"]),
]
NUMERAL_RULES = 2
# Words that make a level numeral meaningless: "Manager I" is not entry level.
NUMERAL_BLOCKERS = ["manager", "director", "vp", "head", "chief", "principal"]
SENIORITY_DEFAULT = "unspecified"

# People leadership: any of the first list and none of the second, as words.
LEADERSHIP_INCLUDE = ["manager", "management", "head of", "director", "vp", "chief"]
LEADERSHIP_EXCLUDE = ["product manager", "program manager", "project manager",
                      "account manager", "success manager", "community manager"]

# Job-family rules in order; specific families come before generic ones.
FAMILY_RULES = [
    ("analytics engineering", "any", ["analytics engineer"]),
    ("data science", "any", ["data (?:scientist|science)"]),
    ("ml engineering", "start", ["(?:machine learning|ml|ai) engineer"]),
    ("research", "start", ["research (?:scientist|engineer)"]),
    ("data engineering", "any", ["data engineer"]),
    ("analytics", "any", ["(?:data|business|bi|financial|quantitative) analyst"]),
    ("analytics", "word", ["analytics", "business intelligence", "bizops", "business operations"]),
    ("solutions engineering", "any",
     ["(?:solutions?|sales|field|forward deployed|partner) (?:architect|engineer)"]),
    ("customer success", "any",
     ["customer success", "technical account", "support engineer", "customer engineer"]),
    ("security", "word", ["security", "infosec", "trust and safety", "privacy"]),
    ("infrastructure", "start",
     ["(?:sre|site reliability|infrastructure|platform|devops|systems) engineer"]),
    ("software engineering", "any",
     ["(?:software|backend|back.end|frontend|front.end|full.?stack|mobile|ios|android|web) engineer"]),
    ("product", "any", ["product manager", "product management", "product lead"]),
    ("design", "word", ["designer", "design", "ux", "ui"]),
    ("sales", "any", ["account executive", "account manager", "sales", "revenue", "deal desk",
                      "business development"]),
    ("people", "any", ["recruiter", "recruiting", "people", "talent", "compensation",
                       "hr" + NOT_BEFORE_WORD]),
    ("marketing", "any", ["marketing", "growth", "brand", "content", "communications"]),
    ("legal", "word", ["counsel", "legal", "attorney", "paralegal", "compliance"]),
    ("finance", "word", ["finance", "accounting", "controller", "treasury", "fp&a", "audit"]),
    ("operations", "word", ["operations", "program manager", "project manager", "chief of staff",
                            "strategy"]),
    ("software engineering", "word", ["engineer"]),
]
FAMILY_DEFAULT = "other"

# The families counted as data roles by the site's filter.
DATA_FAMILIES = ["analytics", "analytics engineering", "data engineering", "data science",
                 "ml engineering", "research"]

FAMILY_LABELS = sorted({label for label, _, _ in FAMILY_RULES} | {FAMILY_DEFAULT})


def _lower_title(title: Column | str, lowered: bool = False) -> Column:
    if lowered:
        return F.col(title) if isinstance(title, str) else title
    return fold_case(title)


def seniority_band(title: Column | str = "title", lowered: bool = False) -> Column:
    """Seniority label of a title; NULL titles are ``unspecified``.

    ``lowered`` says the column is already case-folded.
    """
    t = _lower_title(title, lowered)
    blocked = t.rlike(word_pattern(NUMERAL_BLOCKERS))
    expr = None
    for i, (label, kind, terms) in enumerate(SENIORITY_RULES):
        cond = t.rlike(word_pattern(terms, kind))
        if i >= len(SENIORITY_RULES) - NUMERAL_RULES:
            cond = ~blocked & cond
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(SENIORITY_DEFAULT)


def is_people_leadership(title: Column | str = "title", lowered: bool = False) -> Column:
    """True for titles that manage people; NULL for a NULL title."""
    t = _lower_title(title, lowered)
    return t.rlike(word_pattern(LEADERSHIP_INCLUDE)) & ~t.rlike(word_pattern(LEADERSHIP_EXCLUDE))


def job_family(title: Column | str = "title", lowered: bool = False) -> Column:
    """Job family of a title; NULL titles are ``other``."""
    t = _lower_title(title, lowered)
    expr = None
    for label, kind, terms in FAMILY_RULES:
        cond = t.rlike(word_pattern(terms, kind))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(FAMILY_DEFAULT)


def title_norm(title: Column | str = "title") -> Column:
    """Title with Unicode spaces stripped at both ends, lower-cased."""
    return fold_case(strip_unicode_spaces(title))


def requisition_key(company_token: Column | str = "company_token",
                    title: Column | str = "title") -> Column:
    """MD5 of ``company_token|normalised title``; NULL if either is NULL."""
    token = F.col(company_token) if isinstance(company_token, str) else company_token
    return F.md5(F.concat(token, F.lit("|"), title_norm(title)))


def assign_requisitions(postings: DataFrame) -> DataFrame:
    """Add ``requisition_key``: one role per company and normalised title."""
    return postings.withColumn("requisition_key", requisition_key())


def classify_seniority(postings: DataFrame) -> DataFrame:
    return postings.withColumn("seniority_band", seniority_band())


def flag_leadership(postings: DataFrame) -> DataFrame:
    return postings.withColumn("is_people_leadership", is_people_leadership())


def classify_job_family(postings: DataFrame) -> DataFrame:
    return postings.withColumn("job_family", job_family())


def title_labels(titles: DataFrame) -> DataFrame:
    """All three labels for each row of a table with a ``title`` column."""
    return titles.select("*", seniority_band().alias("seniority_band"),
                         is_people_leadership().alias("is_people_leadership"),
                         job_family().alias("job_family"))
