"""Landing: fetched board responses to envelopes, envelopes to observations.

An envelope is one board-day (or one page of it): board metadata and the
vendor's postings, each kept as its raw JSON text. Observations are the
exploded postings with their key and content hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boardloom.sources.tables import ENVELOPE_READ, ENVELOPES, JSON_TIMESTAMP_FORMAT

ENVELOPE_COLUMNS = [f.name for f in ENVELOPES.fields]
OBSERVATION_COLUMNS = ["snapshot_date", "fetched_at", "ats", "company_name", "company_token",
                       "segment", "posting_id", "posting_key", "payload_hash", "payload"]
# Vendors whose body without a jobs list means an empty board, not an error.
EMPTY_WITHOUT_JOBS = ["ashby"]

# Payload fields each vendor's staging reads, as JSON paths.
VENDOR_FIELDS = {
    "greenhouse": ["id", "title", "location.name", "departments[0].name", "absolute_url",
                   "first_published", "updated_at", "content"],
    "ashby": ["id", "title", "location", "department", "team", "employmentType", "jobUrl",
              "publishedAt", "isRemote", "descriptionPlain",
              "compensation.compensationTierSummary"],
}


_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(text: Column) -> Column:
    """True when the whole text is one JSON object and nothing else.

    Parsers stop at the end of the first value. So the text is read as a field
    of an object in which another field follows, which comes to light only if
    no more than further fields stand after the first value. A list of the text
    alone can't hold such fields, so both together leave one whole value.
    """
    read = F.from_json(F.concat(F.lit('{"text":'), text, F.lit(',"text ended":true}')),
                       "`text ended` boolean", _STRICT_JSON)
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.coalesce(text.rlike(r"^[ \t\r\n]*\{") & read["text ended"] & alone, F.lit(False))


def pack_envelopes(responses: DataFrame, boards: DataFrame) -> DataFrame:
    """Envelopes from fetched responses; failed fetches are dropped.

    Keeps rows with status 200 whose body is a JSON object, joined to the
    registry. A body without ``jobs`` is an error for most vendors and an
    empty board for those in ``EMPTY_WITHOUT_JOBS``; ``jobs`` that are not a
    list are an error for all.
    """
    ok = responses.filter((F.col("http_status") == 200) & F.col("body").isNotNull()
                          & is_json_object(F.col("body")))
    parsed = ok.select("company_token", "snapshot_date", "fetched_at",
                       F.from_json("body", "jobs array<string>")["jobs"].alias("jobs"),
                       F.get_json_object("body", "$.jobs").isNull().alias("_absent"))
    joined = parsed.join(boards.select("company_token", "company_name", "ats", "segment"),
                         "company_token", "inner")
    jobs = F.when(F.col("jobs").isNotNull(), F.col("jobs")) \
        .when(F.col("_absent") & F.col("ats").isin(*EMPTY_WITHOUT_JOBS), F.array().cast("array<string>"))
    return (joined.withColumn("jobs", jobs).filter(F.col("jobs").isNotNull())
            .withColumn("posting_count", F.size("jobs").cast("long"))
            .select(*ENVELOPE_COLUMNS))


def write_envelopes(envelopes: DataFrame, path: str) -> None:
    """Write envelopes as JSON records, one folder per landed day and board.

    A board landed again for a day replaces its folder; boards and days that
    are not in ``envelopes`` keep theirs. A large board-day takes several files.
    """
    (envelopes.hint("rebalance", "snapshot_date", "company_token")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("snapshot_date", "company_token")
     .option("ignoreNullFields", "false").option("timestampFormat", JSON_TIMESTAMP_FORMAT)
     .json(path))


def read_envelopes(spark: SparkSession, path: str, fmt: str = "json") -> DataFrame:
    """Scan landed envelopes (JSON files or a Parquet table), fixed schema.

    Seven columns, no inference; postings stay as their exact JSON text,
    and a record that does not fit the schema fails the read.
    """
    reader = (spark.read.schema(ENVELOPE_READ).option("mode", "FAILFAST")
              .option("timestampFormat", JSON_TIMESTAMP_FORMAT))
    df = reader.json(path) if fmt == "json" else reader.format(fmt).load(path)
    return df.select(*[f.name for f in ENVELOPE_READ.fields])


def board_coverage(boards: DataFrame, envelopes: DataFrame, only: str | None = None) -> DataFrame:
    """Per landed day: boards in scope, landed, skipped, postings, majority flag.

    ``only`` restricts the registry to one vendor or one board token.
    Boards no fetcher supports count as skipped.
    """
    scope = boards
    if only is not None:
        scope = scope.filter((F.col("ats") == only) | (F.col("company_token") == only))
    tokens = scope.select("company_token")
    total = tokens.agg(F.count(F.lit(1))).scalar()
    days = envelopes.select("snapshot_date").distinct()
    per_day = (envelopes.join(tokens, "company_token", "left_semi")
               .groupBy("snapshot_date")
               .agg(F.count_distinct("company_token").alias("_landed"),
                    F.sum("posting_count").alias("_postings")))
    landed = F.coalesce("_landed", F.lit(0)).cast("long")
    return (days.join(per_day, "snapshot_date", "left")
            .select("snapshot_date", total.alias("boards"), landed.alias("boards_landed"),
                    (total - landed).alias("boards_skipped"),
                    F.coalesce("_postings", F.lit(0)).cast("long").alias("postings"),
                    ((total - landed) * 2 > total).alias("majority_failed")))


def board_health(boards: DataFrame, packed: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Whether each board of the registry still answers, and on how many days it has been missing since it last did.

    ``packed`` holds the envelopes of the latest fetch. ``status`` is ``OK``
    with postings, ``EMPTY`` without, and ``--`` if the board did not answer or
    no fetcher supports its vendor.
    """
    answers = packed.groupBy("company_token").agg(F.sum(F.size("jobs")).cast("long").alias("_jobs"))
    last = snapshots.groupBy("company_token").agg(F.max("snapshot_date").alias("last_listed_date"))
    # There are only as many days as the store has; each is followed by those after it.
    days = snapshots.select("snapshot_date").distinct()
    after = days.select(F.col("snapshot_date").alias("last_listed_date"),
                        (F.row_number().over(Window.orderBy(F.desc("snapshot_date"))) - 1).cast("long").alias("_after"))
    fetched = F.when(F.col("ats").isin(*VENDOR_FIELDS), F.col("_jobs"))
    status = F.when(fetched > 0, "OK").when(fetched == 0, "EMPTY").otherwise("--")
    return (boards.join(answers, "company_token", "left").join(last, "company_token", "left")
            .join(after, "last_listed_date", "left")
            .select("company_token", "ats", status.alias("status"), F.coalesce(fetched, F.lit(0)).alias("postings"),
                    "last_listed_date", F.coalesce("_after", days.agg(F.count(F.lit(1))).scalar()).alias("silent_days")))


def explode_postings(envelopes: DataFrame) -> DataFrame:
    """One observation per listed posting: key, content hash and raw text."""
    rows = envelopes.select("snapshot_date", "fetched_at", "ats", "company_name", "company_token",
                            "segment", F.explode("jobs").alias("payload"))
    posting_id = F.when(is_json_object(F.col("payload")), F.get_json_object("payload", "$.id"))
    return rows.select(
        "snapshot_date", "fetched_at", "ats", "company_name", "company_token", "segment",
        posting_id.alias("posting_id"),
        F.concat(F.col("company_token"), F.lit(":"), posting_id).alias("posting_key"),
        F.md5(F.col("payload")).alias("payload_hash"),
        "payload")


def payload_quarantine(envelopes: DataFrame) -> DataFrame:
    """Landed postings that cannot be keyed: not a JSON object, or no id."""
    rows = envelopes.select("snapshot_date", "company_token", F.explode("jobs").alias("payload"))
    reason = (F.when(~is_json_object(F.col("payload")), "unparsable")
              .when(F.get_json_object("payload", "$.id").isNull(), "missing_id"))
    return (rows.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("snapshot_date", "company_token", "reason", "payload"))


def payload_field_coverage(envelopes: DataFrame) -> DataFrame:
    """Per vendor and field read by staging: postings and how many lack it."""
    parts = []
    for vendor, fields in VENDOR_FIELDS.items():
        rows = envelopes.filter(F.col("ats") == vendor).select(F.explode("jobs").alias("p"))
        missing = [F.count_if(F.get_json_object("p", f"$.{f}").isNull()).alias(f"m{i}")
                   for i, f in enumerate(fields)]
        counts = rows.agg(F.count(F.lit(1)).alias("postings"), *missing)
        stack = ", ".join(f"'{f}', m{i}" for i, f in enumerate(fields))
        parts.append(counts.filter(F.col("postings") > 0).select(
            F.lit(vendor).alias("ats"), "postings",
            F.expr(f"stack({len(fields)}, {stack}) as (field, missing)")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("ats", "field", "postings", F.col("missing").cast("long"))
