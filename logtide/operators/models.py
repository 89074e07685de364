"""Learned scores built from aggregates.

``account_anomaly_scores`` learns each account's normal daily activity from its
history and scores the most recent days against it. ``issue_close_classifier``
trains a logistic regression on issue titles and pull-request flags. Both keep the
heavy lifting in Spark aggregations and MLlib estimators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.operators.balances import utc_date
from logtide.operators.transactions import accepted
from logtide.session import stored


def account_anomaly_scores(transactions: DataFrame, recent_days: int = 7,
                           prior_weight: float = 5.0, threshold: float = 3.0) -> DataFrame:
    """Score each account's last ``recent_days`` UTC days against its own history.

    Learned per account from the calendar days between its first transaction and the recent
    window: mean and standard deviation of the daily transaction count and daily amount, where
    quiet days count as zero, shrunk toward the
    population's values with weight ``prior_weight`` days so that short histories
    borrow strength. Deviations are taken to be at least those of random arrivals. The recent window's average daily count and amount become
    z-scores; ``score`` is the larger absolute z-score and ``anomalous`` marks
    scores above ``threshold``. Accounts active only in the recent window are
    scored against the population.
    """
    acc = accepted(transactions)
    daily = (acc.groupBy("key", utc_date("time").alias("day"))
             .agg(F.count(F.lit(1)).cast("double").alias("n"),
                  F.sum("amount").cast("double").alias("amt")))
    last_day = acc.agg(F.max(utc_date("time")).alias("_last")).withColumn("_one", F.lit(1))
    # Single-row broadcast of the period's last day.
    daily = daily.withColumn("_one", F.lit(1)).join(F.broadcast(last_day), "_one") \
        .withColumn("recent", F.col("day") > F.date_sub("_last", recent_days))
    base = daily.filter(~F.col("recent"))
    span = F.datediff(F.date_sub(F.max("_last"), recent_days), F.min("day")) + 1
    sums = base.groupBy("key").agg(span.cast("double").alias("base_days"), F.sum("n").alias("n"), F.sum(F.col("n") ** 2).alias("nn"),
                                   F.sum("amt").alias("a"), F.sum(F.col("amt") ** 2).alias("aa"))

    def moments(days, prefix: str) -> list:
        """Mean and standard deviation per calendar day, where days without transactions count as zero."""
        return [f(total, squares, days).alias(f"{prefix}{name}") for total, squares, tail in (("n", "nn", "n"), ("a", "aa", "a"))
                for f, name in ((lambda t, q, d: F.col(t) / d, f"mu_{tail}"),
                                (lambda t, q, d: F.sqrt(F.greatest(F.col(q) / d - (F.col(t) / d) ** 2, F.lit(0.0))), f"sd_{tail}"))]

    per_acct = sums.select("key", "base_days", *moments(F.col("base_days"), ""))
    pop = sums.agg(*[F.sum(c).alias(c) for c in ("base_days", "n", "nn", "a", "aa")]) \
        .select(*moments(F.col("base_days"), "p")).withColumn("_one", F.lit(1))
    recent = daily.filter(F.col("recent")).groupBy("key").agg(
        (F.sum("n") / F.lit(float(recent_days))).alias("recent_daily_count"),
        (F.sum("amt") / F.lit(float(recent_days))).alias("recent_daily_amount"))
    keys = daily.select("key").distinct()
    w = F.lit(prior_weight)
    d = F.coalesce(F.col("base_days"), F.lit(0.0))

    def shrunk(own, popv):
        return (F.coalesce(F.col(own), F.lit(0.0)) * d + F.col(popv) * w) / (d + w)

    model = (keys.join(per_acct, "key", "left").join(recent, "key", "left")
             .withColumn("_one", F.lit(1)).join(F.broadcast(pop), "_one")
             .select("key", d.cast("bigint").alias("history_days"),
                     shrunk("mu_n", "pmu_n").alias("expected_daily_count"),
                     F.greatest(shrunk("sd_n", "psd_n"), F.sqrt(shrunk("mu_n", "pmu_n")), F.lit(1 / recent_days)).alias("_sd_n"),
                     shrunk("mu_a", "pmu_a").alias("expected_daily_amount"),
                     F.greatest(shrunk("sd_a", "psd_a"), F.abs(shrunk("mu_a", "pmu_a")), F.lit(1.0)).alias("_sd_a"),
                     F.coalesce("recent_daily_count", F.lit(0.0)).alias("recent_daily_count"),
                     F.coalesce("recent_daily_amount", F.lit(0.0)).alias("recent_daily_amount")))
    z_n = (F.col("recent_daily_count") - F.col("expected_daily_count")) / F.col("_sd_n")
    z_a = (F.col("recent_daily_amount") - F.col("expected_daily_amount")) / F.col("_sd_a")
    scored = model.withColumn("count_z", z_n).withColumn("amount_z", z_a) \
        .withColumn("score", F.greatest(F.abs("count_z"), F.abs("amount_z")))
    return scored.select("key", "history_days", "expected_daily_count", "expected_daily_amount",
                         "recent_daily_count", "recent_daily_amount", "count_z", "amount_z",
                         "score", (F.col("score") > F.lit(threshold)).alias("anomalous"))




def issue_close_classifier(issues: DataFrame, new_issues: DataFrame | None = None, holdout_share: float = 0.2, seed: int = 7,
                           reg_param: float = 0.05) -> DataFrame:
    """Predict from an issue's first title and pull-request flag whether it is
    seen closed within the period (any version with state ``closed``).

    The model learns from ``issues`` and also scores ``new_issues``, whose ``split`` is ``new``.

    Features: hashed title words (TF-IDF) and the pull-request flag; model:
    logistic regression (MLlib) with L2 strength ``reg_param``, so titles without
    signal fall back to the prior instead of being memorised. Issues are split into training and held-out sets
    by a hash of their key, so the split is stable across runs. Output: one row per
    issue with the label, the split, the predicted probability and class. Every row also tells how far to trust
    them: ``holdout_auc``, the area under the ROC curve on held-out issues (0.5 is chance), and ``holdout_accuracy``
    beside ``holdout_base_rate``, the accuracy of always naming the more frequent class.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    key = ["owner", "repository", "number"]
    order = F.struct("updated_at", "page_id", "position")

    def outcomes(versions: DataFrame) -> DataFrame:
        first = versions.filter(F.col("error").isNull()).groupBy(*key).agg(
            F.min_by(F.struct("title", "pr_url"), order).alias("_first"), F.max((F.col("state") == "closed").cast("double")).alias("label"))
        return first.select(*key, F.col("_first.title").alias("title"),
                            F.col("_first.pr_url").isNotNull().cast("double").alias("is_pull_request"), "label")

    bucket = F.pmod(F.xxhash64(*key, F.lit(seed)), F.lit(1000)) / F.lit(1000.0)
    known = outcomes(issues).withColumn("split", F.when(bucket < holdout_share, "test").otherwise("train"))
    data = stored(known if new_issues is None else known.unionByName(outcomes(new_issues).withColumn("split", F.lit("new"))), "outcomes")
    estimator = Pipeline(stages=[
        RegexTokenizer(inputCol="title", outputCol="_words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
        HashingTF(inputCol="_words", outputCol="_tf", numFeatures=1 << 14),
        IDF(inputCol="_tf", outputCol="_tfidf"),
        VectorAssembler(inputCols=["_tfidf", "is_pull_request"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=reg_param),
    ])
    model = estimator.fit(data.filter(F.col("split") == "train"))
    scored = model.transform(data)
    held_out = scored.filter(F.col("split") == "test")
    closed, right, n = held_out.agg(F.avg("label"), F.avg((F.col("label") == F.col("prediction")).cast("double")), F.count(F.lit(1))).first()
    auc = BinaryClassificationEvaluator().evaluate(held_out) if n else None
    trust = {"holdout_auc": auc, "holdout_accuracy": right, "holdout_base_rate": max(closed, 1 - closed) if n else None}
    return scored.select(*key, "is_pull_request", "label", "split",
                         vector_to_array("probability")[1].alias("probability_closed"),
                         F.col("prediction").alias("predicted_closed"), *[F.lit(v).cast("double").alias(c) for c, v in trust.items()])
