"""The record archive under redelivery, any arrival order and restarts."""

from pyspark.sql import functions as F

from logtide.sources.records import read_table
from logtide.streaming.archive import archived_records, republish_days, topic_archive_job


def test_every_record_is_archived_once(spark, odd_dir, tmp_path):
    archive, checkpoint = str(tmp_path / "archive"), str(tmp_path / "checkpoint")
    tables = {t: read_table(spark, odd_dir, t).select("key", "value", "topic", "partition", "offset", "timestamp")
              for t in ("bank_transactions", "colour_votes")}
    tables["colour_votes"] = tables["colour_votes"].withColumn("topic", F.lit("007"))
    folders = [str(tmp_path / t) for t in tables]
    # Later offsets land first, and the last run only brings records that are archived already.
    for part in ("offset % 5 > 2", "offset % 5 < 4", "offset % 7 = 0"):
        for folder, table in zip(folders, tables.values(), strict=True):
            table.filter(part).write.mode("append").parquet(folder)
        topic_archive_job(spark, folders, archive, checkpoint)
    both = tables["bank_transactions"].unionByName(tables["colour_votes"]).distinct()
    got = archived_records(spark, archive)
    assert got.count() == both.count()
    assert both.exceptAll(got.select(both.columns)).count() == 0

    day = got.agg(F.min("day")).first()[0].isoformat()
    republish_days(spark, archive, day, day, str(tmp_path / "again"), fmt="parquet")
    again = spark.read.parquet(str(tmp_path / "again"))
    assert again.count() == both.filter(F.to_date("timestamp") == day).count() > 0
