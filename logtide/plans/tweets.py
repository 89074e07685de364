"""Jobs over the ``tweet_records`` topic and the stored ``tweet_index``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logtide.operators import documents as D
from logtide.operators import tweets as W
from logtide.operators import influence, search, similarity
from logtide.session import stored
from logtide.sources.records import read_table

TABLE = "tweet_records"
INDEX = "tweet_index"


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TABLE)


def _index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, INDEX)


def important_tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tweet records whose author has more than 1,000 followers, unchanged."""
    return W.important_tweets(_records(spark, tables_dir))


def keyword_tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tweet records whose text mentions aws, kafka or cnn as a whole word, unchanged."""
    return W.keyword_tweets(_records(spark, tables_dir))


def route_statuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statuses routed to the status topic; delete notices and unreadable values dropped."""
    return W.route_statuses(_records(spark, tables_dir))


def key_by_document_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record with its tweet id for keyed storage, or the reason it has none."""
    return W.key_by_document_id(_records(spark, tables_dir)).drop("timestamp")


def keyword_mentions_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statuses and distinct authors mentioning each tracked term per UTC hour."""
    return W.keyword_mentions_hourly(_records(spark, tables_dir))


def top_authors_by_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 posting authors with the most followers, with their status counts."""
    return W.top_authors_by_reach(_records(spark, tables_dir))


def author_follower_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per author: followers at the first and last readable status, and the change."""
    return W.author_follower_changes(_records(spark, tables_dir))


def important_share_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statuses per day and the share passing the important-author filter."""
    return W.important_share_by_day(_records(spark, tables_dir))


def tweet_feed_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per day and kind (ok, blank, malformed, delete, no id, no followers)."""
    return W.tweet_feed_quality(_records(spark, tables_dir))


def most_retweeted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 original tweets retweeted most in the feed."""
    return W.most_retweeted(_records(spark, tables_dir))


def tweet_version_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids delivered more than once: deliveries, distinct versions and the one kept."""
    return W.tweet_version_report(_records(spark, tables_dir))


def trending_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, up to 50 words and hashtags holding at least 1 % of the tokens."""
    return W.trending_terms(_records(spark, tables_dir))


def upsert_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored index merged with the feed as a new table: one current document per id, last write wins."""
    return stored(D.upsert_documents(_index(spark, tables_dir), _records(spark, tables_dir)), "document-index")


def bulk_index_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bulk-index action lines for accepted tweets, cut into requests of at most 100."""
    return D.bulk_actions(_records(spark, tables_dir)).drop("doc")


def apply_delete_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merged index without ids deleted after their last write."""
    return D.apply_delete_notices(_index(spark, tables_dir), _records(spark, tables_dir))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statuses grouped with their near copies (retweets, repeated spam)."""
    return similarity.tweet_near_duplicates(_records(spark, tables_dir))


def search_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most relevant stored documents for each search."""
    return search.search_documents(_index(spark, tables_dir))


def author_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Authors scored by how much they are retweeted by authors who are retweeted themselves."""
    return influence.author_influence(_records(spark, tables_dir).unionByName(read_table(spark, tables_dir, "tweet_reposts")))
