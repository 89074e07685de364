"""Tweet feed records: statuses and delete notices as a social feed delivers them.

Values are parsed once into Spark's VARIANT type (``try_parse_json``), which keeps
the JSON type of every field: a followers count written as a number and one
written as text are told apart, and an ``id_str`` holding an object is
recognised as unusable. Malformed, blank or non-object values never fail a job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtide.functions import ws_trim
from logtide.functions.json import NUMERIC_TYPES, json_integer, json_string, json_type
from logtide.operators.balances import utc_date
from logtide.operators.common import parsed_json
from logtide.sources.records import RECORD_ID, distinct_records

# Terms tracked by the feed filter, and the extra term of the music ingest.
DEFAULT_TERMS = ("aws", "kafka", "cnn")
MENTION_TERMS = ("aws", "kafka", "cnn", "music")
IMPORTANT_THRESHOLD = 1000
STATUS_TOPIC = "twitter_status_connect"
DELETE_TOPIC = "twitter_deletes_connect"
IMPORTANT_TOPIC = "important_tweets"
ORDER = ("timestamp", "partition", "offset")
RECORD_COLUMNS = ("key", "value", "topic", "partition", "offset", "timestamp")


def term_pattern(terms: Sequence[str]) -> str:
    """Whole-word, case-insensitive match of any term: no letter, digit or
    underscore directly before or after it."""
    import re
    alternation = "|".join(re.escape(t) for t in terms)
    return rf"(?iu)(?<![\p{{L}}\p{{N}}_])(?:{alternation})(?![\p{{L}}\p{{N}}_])"


def mentions(text: Column, terms: Sequence[str]) -> Column:
    """True when the text mentions any of ``terms`` as a whole word (case ignored)."""
    return F.coalesce(text.rlike(term_pattern(terms)), F.lit(False))


def parse_feed(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """Records with the parsed value and its classification.

    Adds ``_v`` (VARIANT or null), ``is_object``, ``is_delete`` (object with a
    top-level ``delete`` field) and ``is_status`` (object without one)."""
    src = distinct_records(records) if dedupe else records
    staged = parsed_json(src, F.col("value").cast("string"))
    deleted = F.col("is_object") & F.try_variant_get(F.col("_v"), "$.delete", "variant").isNotNull()
    return staged.withColumn("is_delete", deleted) \
        .withColumn("is_status", F.col("is_object") & ~F.col("is_delete"))


def followers(parsed: DataFrame) -> Column:
    """``user.followers_count`` as an integer, 0 when missing or unusable."""
    return F.coalesce(json_integer(F.col("_v"), "$.user.followers_count"), F.lit(0).cast("bigint"))


def status_text(parsed: DataFrame) -> Column:
    """The ``text`` field when it is a JSON string."""
    return json_string(F.col("_v"), "$.text")


def distinct_statuses(records: DataFrame, **fields: Column) -> DataFrame:
    """Every status once: its record id, ``timestamp`` and ``fields``, expressions over :func:`parse_feed`.

    Redelivered copies are removed after parsing, so the shuffle carries these columns and no raw value."""
    statuses = parse_feed(records, dedupe=False).filter("is_status")
    return distinct_records(statuses.select(*RECORD_ID, "timestamp", *[c.alias(name) for name, c in fields.items()]))


def important_tweets(records: DataFrame, threshold: int = IMPORTANT_THRESHOLD) -> DataFrame:
    """Records whose author has more than ``threshold`` followers, unchanged."""
    parsed = parse_feed(records, dedupe=False)
    kept = parsed.filter(F.col("is_status") & (followers(parsed) > F.lit(threshold)))
    return distinct_records(kept.select(*RECORD_COLUMNS))


def keyword_tweets(records: DataFrame, terms: Sequence[str] = DEFAULT_TERMS) -> DataFrame:
    """Records whose JSON ``text`` mentions any term as a whole word, unchanged."""
    parsed = parse_feed(records, dedupe=False)
    return distinct_records(parsed.filter(F.col("is_object") & mentions(status_text(parsed), terms)).select(*RECORD_COLUMNS))


def is_important(parsed: DataFrame, terms: Sequence[str] = DEFAULT_TERMS, threshold: int = IMPORTANT_THRESHOLD) -> Column:
    """Whether a row of :func:`parse_feed` is a status that mentions a term and whose author passes the follower threshold."""
    return F.col("is_status") & mentions(status_text(parsed), terms) & (followers(parsed) > F.lit(threshold))


def important_keyword_tweets(records: DataFrame, terms: Sequence[str] = DEFAULT_TERMS,
                             threshold: int = IMPORTANT_THRESHOLD, dedupe: bool = True) -> DataFrame:
    """Statuses that mention a term and whose author passes the follower threshold,
    re-addressed to the important-tweets topic."""
    parsed = parse_feed(records, dedupe=False)
    kept = parsed.filter(is_important(parsed, terms, threshold)).select(*RECORD_COLUMNS)
    return (distinct_records(kept) if dedupe else kept).withColumn("topic", F.lit(IMPORTANT_TOPIC))


def route_statuses(records: DataFrame, process_deletes: bool = False) -> DataFrame:
    """Statuses to the status topic; delete notices to the delete topic when
    ``process_deletes``, else dropped; unparsable values dropped."""
    parsed = parse_feed(records, dedupe=False)
    wanted = F.col("is_status") | F.col("is_delete") if process_deletes else F.col("is_status")
    routed = F.when(F.col("is_status"), F.lit(STATUS_TOPIC)).otherwise(F.lit(DELETE_TOPIC))
    kept = distinct_records(parsed.filter(wanted).select(*RECORD_ID, routed.alias("routed"), F.col("value").cast("string").alias("value")))
    return kept.select("partition", "offset", F.col("routed").alias("topic"), "value")


def key_by_document_id(records: DataFrame, id_field: str = "id_str", dedupe: bool = True) -> DataFrame:
    """``partition, offset, id, doc, error`` (+ ``timestamp``): the document id is a
    top-level string, or a number written as decimal text; anything else rejects."""
    parsed = parse_feed(records, dedupe)
    path = f"$.{id_field}"
    t = json_type(F.col("_v"), path)
    usable = F.col("is_object") & ((t == "STRING") | t.isin(*NUMERIC_TYPES) | t.startswith("DECIMAL"))
    doc = F.col("value").cast("string")
    error = (F.when(F.col("value").isNull() | (F.length(ws_trim(doc)) == 0), F.lit("blank value"))
             .when(~F.col("is_object"), F.lit("not a JSON object"))
             .when(t.isNull(), F.lit(f"no {id_field}"))
             .when(~usable, F.concat(F.lit(f"{id_field} is "),
                                     F.when(t == "VOID", F.lit("null")).otherwise(F.lower(F.split(t, "<")[0])))))
    return parsed.select("partition", "offset", "timestamp",
                         F.when(usable, F.try_variant_get(F.col("_v"), path, "string")).alias("id"),
                         doc.alias("doc"), error.alias("error"))


def keyword_mentions_hourly(records: DataFrame, terms: Sequence[str] = MENTION_TERMS) -> DataFrame:
    """Per term and UTC hour: statuses mentioning it and distinct authors."""
    text = json_string(F.col("_v"), "$.text")
    matched = F.array_compact(F.array(*[F.when(mentions(text, [t]), F.lit(t)) for t in terms]))
    hour = F.timestamp_micros(F.floor(F.unix_micros("timestamp") / F.lit(3_600_000_000)) * F.lit(3_600_000_000))
    statuses = distinct_statuses(records, terms=matched, author=json_string(F.col("_v"), "$.user.id_str"))
    rows = statuses.filter(F.size("terms") > 0).select(F.explode("terms").alias("term"), hour.alias("hour"), "author")
    return rows.groupBy("term", "hour").agg(F.count(F.lit(1)).alias("statuses"),
                                            F.count_distinct("author").alias("authors"))


def author_statuses(records: DataFrame) -> DataFrame:
    """Statuses with a string ``user.id_str``: author, screen name, followers."""
    v = F.col("_v")
    statuses = distinct_statuses(records, author=json_string(v, "$.user.id_str"), screen_name=json_string(v, "$.user.screen_name"),
                                 followers=json_integer(v, "$.user.followers_count"))
    return statuses.filter(F.col("author").isNotNull())


def top_authors_by_reach(records: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` authors with most followers (greatest value seen, 0 when unreadable)."""
    pos = F.struct(*[F.col(c) for c in ORDER])
    per_author = (author_statuses(records)
                  .groupBy("author")
                  .agg(F.max(F.coalesce("followers", F.lit(0).cast("bigint"))).alias("followers"),
                       F.count(F.lit(1)).alias("statuses"),
                       F.max_by("screen_name", pos).alias("screen_name")))
    order = [F.col("followers").desc(), F.col("author").asc()]
    top = per_author.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "author", "screen_name", "followers", "statuses")


def author_follower_changes(records: DataFrame) -> DataFrame:
    """Per author: followers at the first and last status where they are readable."""
    pos = F.struct(*[F.col(c) for c in ORDER])
    rows = author_statuses(records).filter(F.col("followers").isNotNull())
    return (rows.groupBy("author")
            .agg(F.count(F.lit(1)).alias("statuses"),
                 F.min_by("followers", pos).alias("first_followers"),
                 F.max_by("followers", pos).alias("last_followers"))
            .withColumn("change", F.col("last_followers") - F.col("first_followers")))


def important_share_by_day(records: DataFrame, threshold: int = IMPORTANT_THRESHOLD) -> DataFrame:
    """Statuses per UTC day and the share whose author passes the follower threshold."""
    statuses = distinct_statuses(records, passes=followers(records) > F.lit(threshold))
    return (statuses.groupBy(utc_date("timestamp").alias("day"))
            .agg(F.count(F.lit(1)).alias("statuses"), F.count_if("passes").alias("important"))
            .withColumn("share", F.col("important") / F.col("statuses")))


def feed_kinds(records: DataFrame) -> DataFrame:
    """Each distinct record's id and time with its kind: blank, malformed, delete, no_id,
    no_followers or ok (first that applies)."""
    v = F.col("_v")
    id_t = json_type(v, "$.id_str")
    id_ok = (id_t == "STRING") | id_t.isin(*NUMERIC_TYPES) | id_t.startswith("DECIMAL")
    text = F.col("value").cast("string")
    kind = (F.when(F.col("value").isNull() | (F.length(ws_trim(text)) == 0), "blank")
            .when(~F.col("is_object"), "malformed")
            .when(F.col("is_delete"), "delete")
            .when(~F.coalesce(id_ok, F.lit(False)), "no_id")
            .when(json_integer(v, "$.user.followers_count").isNull(), "no_followers")
            .otherwise("ok"))
    return distinct_records(parse_feed(records, dedupe=False).select(*RECORD_ID, "timestamp", kind.alias("kind")))


def tweet_feed_quality(records: DataFrame) -> DataFrame:
    """Distinct records per UTC day and kind."""
    return (feed_kinds(records).groupBy(utc_date("timestamp").alias("day"), "kind")
            .agg(F.count(F.lit(1)).alias("records")))


def most_retweeted(records: DataFrame, n: int = 100) -> DataFrame:
    """Original tweets by number of distinct retweet records in the feed."""
    v = F.col("_v")
    rows = distinct_statuses(records, id=json_string(v, "$.retweeted_status.id_str"), retweeter=json_string(v, "$.user.id_str"))
    per = rows.filter(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("retweets"),
                                 F.count_distinct("retweeter").alias("retweeters"))
    order = [F.col("retweets").desc(), F.col("id").asc()]
    top = per.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "id", "retweets", "retweeters")


def tweet_version_report(records: DataFrame) -> DataFrame:
    """Ids accepted more than once: deliveries, distinct versions, last position."""
    pos = F.struct(*[F.col(c) for c in ORDER])
    ok = key_by_document_id(records).filter(F.col("error").isNull())
    return (ok.groupBy("id")
            .agg(F.count(F.lit(1)).alias("deliveries"), F.count_distinct("doc").alias("versions"),
                 F.max_by(F.struct("partition", "offset"), pos).alias("_l"))
            .filter(F.col("deliveries") >= 2)
            .select("id", "deliveries", "versions", F.col("_l.partition").alias("last_partition"),
                    F.col("_l.offset").alias("last_offset")))


def tokens_of(text: Column) -> Column:
    """Maximal runs of letters, digits, underscore, ``#`` and ``@``, lower-cased."""
    runs = F.regexp_extract_all(text, F.lit(r"([\p{L}\p{N}_#@]+)"), 1)
    return F.transform(runs, lambda token: F.lower(token))


def trending_terms(records: DataFrame, top: int = 50, min_share: float = 0.01) -> DataFrame:
    """Per UTC day the most frequent tokens of status texts, found with bounded
    memory (mergeable Misra-Gries summaries, see
    :func:`logtide.operators.sketches.heavy_hitters`): every token above 2 % of the
    day's tokens, none below ``min_share``, counts at most 1 % of the day above
    the exact ones and never below."""
    from logtide.operators.sketches import heavy_hitters
    days = distinct_statuses(records, text=json_string(F.col("_v"), "$.text")).select(
        utc_date("timestamp").cast("string").alias("day"), tokens_of(F.col("text")).alias("tokens"))
    found = heavy_hitters(days, "day", "tokens", top, min_share)
    return found.select(F.col("day").cast("date").alias("day"), F.col("item").alias("token"), "count")
