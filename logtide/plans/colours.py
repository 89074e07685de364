"""Jobs over the ``colour_votes`` topic (user -> favourite colour)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logtide.operators import colours as C
from logtide.session import scratch_path
from logtide.sources.records import read_table

TABLE = "colour_votes"


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TABLE)


def _votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.clean_colour_votes(_records(spark, tables_dir))


def clean_colour_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Votes with blank users and colours dropped, text normalised and the allow-list applied."""
    return _votes(spark, tables_dir)


def latest_colour_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's current colour: the last cleaned vote."""
    return C.latest_colour_per_user(_votes(spark, tables_dir))


def colour_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users per current colour (zero kept for colours that lost all their users)."""
    return C.colour_counts(_votes(spark, tables_dir))


def colour_counts_filter_after(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users per colour when a vote for a disallowed colour withdraws the earlier vote."""
    return C.colour_counts_filter_after(_records(spark, tables_dir))


def colour_counts_as_of(spark: SparkSession, tables_dir: str, cutoff: str = "2025-04-01T00:00:00Z") -> DataFrame:
    """Users per colour from the votes strictly before ``cutoff``."""
    return C.colour_counts_as_of(_votes(spark, tables_dir), cutoff)


def colour_count_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every intermediate colour count: the old colour after removal, the new after addition."""
    return C.colour_count_changelog(_votes(spark, tables_dir))


def colour_count_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The colour count changes as published: colour key, 8-byte big-endian count."""
    return C.colour_count_records(C.colour_count_changelog(_votes(spark, tables_dir)))


def colour_share_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End-of-day users per colour and their share, for every day of the vote log."""
    return C.colour_share_by_day(_votes(spark, tables_dir))


def colour_switches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often a vote followed a vote for another (or the same) colour by the same user."""
    return C.colour_switches(_votes(spark, tables_dir))


def vote_rejects_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Votes per cleaning outcome (null, blank, disallowed colour or ok), with a quarantine table of those dropped."""
    return C.vote_rejects_by_reason(_records(spark, tables_dir), folder=scratch_path(spark, "rejected-votes"))


def approx_voters_per_colour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users who ever voted for each colour (estimated)."""
    return C.approx_voters_per_colour(_votes(spark, tables_dir))


def user_vote_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: votes, colours used, first and current colour with their times."""
    return C.user_vote_history(_votes(spark, tables_dir))


def colour_votes_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Votes and distinct voters per colour in hourly windows of record time."""
    return C.colour_votes_hourly(_votes(spark, tables_dir))


def user_alias_forms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users written in several raw forms that normalisation merges into one."""
    return C.user_alias_forms(_records(spark, tables_dir))


def compact_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vote topic read as a table: last value per raw key, deletes applied."""
    return C.compact_topic(_records(spark, tables_dir))
