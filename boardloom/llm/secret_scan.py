"""Credentials in texts, told apart from examples by who else has them.

Three patterns find what is certainly shaped like a secret. Looser patterns
find more, much of it harmless: keys from tutorials, test vectors, sample
tokens. Those are copied from owner to owner, while a live key stays with
one. So all candidates of the corpus are counted by the repositories and
owners that hold them, and the looser ones stand only if few owners do.
Secrets are compared by their hash and never stored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardloom.llm.common import written

#: Kinds by which every match counts: what to look for, and what a match must look like in full.
_NAME = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
BASE_KINDS = {
    "assign": (_NAME + r"[A-Za-z0-9+/_.=-]+", f"^{_NAME}[A-Za-z0-9+/_.=-]{{6,}}$"),
    "access": (r"AKIA[A-Z0-9]{16,}", ""),
    "hex": (r"[0-9a-f]{24,}", ""),
}
#: Kinds that count only while they look live: keys by their issuer's prefix, then any long mix of letters and digits.
LOOSE_KINDS = {
    "issued": (r"\b(?:gh[opsu]_[A-Za-z0-9]{30,}|github_pat_[A-Za-z0-9_]{30,}|glpat-[A-Za-z0-9_-]{20,}"
               r"|xox[abeprs]-[A-Za-z0-9-]{20,}|[rs]k_(?:live|test)_[A-Za-z0-9]{16,}|npm_[A-Za-z0-9]{30,}"
               r"|AIza[A-Za-z0-9_-]{30,}|SG\.[A-Za-z0-9_-]{16,}\.[A-Za-z0-9_-]{16,}"
               r"|eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,})", ""),
    "mixed": (r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_-]{32,}={0,2}", r"^(?=.*[A-Z])(?=.*[a-z])(?=.*[0-9].*[0-9].*[0-9])"),
}
KINDS = [*BASE_KINDS, *LOOSE_KINDS]
#: A secret that more owners hold is an example.
MOST_OWNERS = 2
#: Parts texts around matches. Texts get another control character in its place, which no pattern takes either.
MARK = "\x01"

SPAN = "struct<start:int,kind:int,end:int,secret:string>"


def _matches(text: Column, kind: str, pattern: str, whole: str) -> Column:
    """The matches of ``pattern`` in ``text``, leftmost first and without overlaps, that look like ``whole``."""
    found = F.regexp_replace(F.translate(text, MARK, "\x02"), f"({pattern})", f"{MARK}$1{MARK}")
    # Matches are the parts at odd places.
    start = F.struct(F.lit(0).alias("at"), F.lit(False).alias("inside"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def step(state: Column, part: Column) -> Column:
        end = state["at"] + F.char_length(part)
        value = F.regexp_replace(part, f"^{_NAME}", "") if kind == "assign" else part
        span = F.struct(state["at"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"),
                        F.sha2(value.cast("binary"), 256).alias("secret"))
        kept = state["inside"] & (part.rlike(whole) if whole else F.lit(True))
        return F.struct(end.alias("at"), (~state["inside"]).alias("inside"),
                        F.when(kept, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    spans = F.aggregate(F.split(found, MARK), start, step, lambda state: state["spans"])
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(f"array<{SPAN}>"))


def candidates(text: Column) -> Column:
    """All spans of a text that may be secrets, sorted; of loose ones, those that overlap no other."""
    none = F.array().cast(f"array<{SPAN}>")
    base = F.concat(none, *[_matches(text, kind, *how) for kind, how in BASE_KINDS.items()])

    def add(spans: Column, kind: str) -> Column:
        more = _matches(text, kind, *LOOSE_KINDS[kind])
        apart = F.filter(more, lambda m: ~F.exists(spans, lambda s: (s["start"] < m["end"]) & (m["start"] < s["end"])))
        return F.concat(spans, apart)

    return F.sort_array(reduce(add, LOOSE_KINDS, base))


def owners_of(found: DataFrame) -> DataFrame:
    """``secret, n_repositories, n_owners`` from ``secret, owner, repository`` rows.

    Copies are combined in each task first, so a secret in countless
    documents is shuffled a few times only. A repository whose owner is not
    known counts as its own.
    """
    owner = F.coalesce(F.concat(F.lit("owner "), F.col("owner").cast("string")),
                       F.concat(F.lit("repository "), F.col("repository").cast("string")))
    return (found.select("secret", owner.alias("owner"), "repository").distinct()
            .groupBy("secret", "owner").agg(F.count("repository").alias("n"))
            .groupBy("secret").agg(F.sum("n").alias("n_repositories"), F.count("owner").alias("n_owners")))


def scan_secrets(docs: DataFrame, repository: str = "doc_id", owner: str = "source",
                 most_owners: int = MOST_OWNERS) -> DataFrame:
    """``doc_id`` and ``found`` for each row: the secrets in its text, in order.

    ``found`` is an array of ``start, kind, end, secret, n_repositories,
    n_owners``: places are code points, the end exclusive, and ``kind`` is a
    place in ``KINDS``. Matches of ``BASE_KINDS`` always stand; those of
    ``LOOSE_KINDS`` only if at most ``most_owners`` owners of the whole
    corpus hold the same secret. Null and empty texts hold none, and repeated
    rows are scanned each. An empty table gives no rows.
    """
    scanned = written(docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.col(repository).cast("string").alias("repository"),
        F.col(owner).cast("string").alias("owner"), candidates(F.coalesce("text", F.lit(""))).alias("spans")), "candidates")
    spans = scanned.select("row", "doc_id", "repository", "owner", F.inline("spans"))
    # Written first: Spark splits a secret with countless copies only where both sides of a join are plain tables.
    holders = written(owners_of(spans), "secret-owners")
    stands = (F.col("kind") < len(BASE_KINDS)) | (F.col("n_owners") <= most_owners)
    told = F.struct("start", "kind", "end", "secret", "n_repositories", "n_owners")
    judged = spans.join(holders, "secret").groupBy("row").agg(
        F.any_value("doc_id").alias("doc_id"), F.sort_array(F.collect_list(F.when(stands, told))).alias("found"))
    clean = scanned.filter(F.size("spans") == 0)
    return judged.select("doc_id", "found").unionByName(
        clean.select("doc_id", F.array().cast(judged.schema["found"].dataType).alias("found")))


def digests(scanned: DataFrame, most_owners: int = MOST_OWNERS) -> DataFrame:
    """Counts and places of the secrets of each document, and how many of them look live or copied."""
    names = F.array(*map(F.lit, KINDS))

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    count = lambda test: F.size(F.filter("found", test)).cast("long")
    of_kind = lambda kind: count(lambda s: s["kind"] == KINDS.index(kind)).alias(f"n_{kind}")
    base = F.filter("found", lambda s: s["kind"] < len(BASE_KINDS))
    return scanned.select(
        "doc_id", *map(of_kind, BASE_KINDS), F.sha2(places(base).cast("binary"), 256).alias("base_sha256"), places(F.col("found")).alias("spans"),
        count(lambda s: s["n_owners"] <= most_owners).alias("n_live"),
        count(lambda s: s["n_owners"] > most_owners).alias("n_copied"))
