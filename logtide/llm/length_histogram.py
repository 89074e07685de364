"""Exact token counts of a corpus for every context limit.

Documents are reduced to a histogram of their encoded lengths. Sums over the longer part of
the histogram answer any question on totals, quantiles and truncation without another pass over texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.llm.tokens import encoder
from logtide.operators.scans import running_aggregates
from logtide.session import stored


def token_lengths(docs: DataFrame, tokenizer_path: str, text_col: str = "text") -> DataFrame:
    """``length``: the number of tokens of every row's text. A null text has none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path)
        for batch in batches:
            lengths = np.fromiter((len(encode(t.as_py())) for t in batch.column(0)), np.int64, batch.num_rows)
            yield pa.record_batch([pa.array(lengths)], names=["length"])

    return docs.select(F.col(text_col).cast("string").alias("text")).mapInArrow(count, "length long")


def context_limits(docs: DataFrame, tokenizer_path: str, text_col: str = "text") -> DataFrame:
    """One row per ``context_limit``, for every encoded length that occurs.

    ``documents`` have just that length and ``documents_cut`` are longer. ``share_whole`` is the share of
    documents that fit, so the smallest limit with a share of at least q is the
    q-quantile. ``tokens`` counts the whole corpus, and ``tokens_kept`` what is left when every
    document is cut to the limit. Between two rows ``tokens_kept`` grows by ``documents_cut`` per token, so
    the rows answer every limit. Null and empty texts count with length 0; no
    documents give no rows.
    """
    histogram = stored(token_lengths(docs, tokenizer_path, text_col).groupBy("length")
                       .agg(F.count(F.lit(1)).alias("documents")), "lengths")
    total = histogram.agg(F.coalesce(F.sum("documents"), F.lit(0)).alias("documents"),
                          F.coalesce(F.sum(F.col("length") * F.col("documents")), F.lit(0)).alias("tokens")).first()
    longer = running_aggregates(
        histogram.withColumn("_all", F.lit(0)), ["_all"], [F.col("length").desc()],
        [-F.floor(F.col("length") / 4096)],
        sums={"documents_cut": F.col("documents"), "_tokens": F.col("length") * F.col("documents")}, inclusive=False)
    return longer.select(
        F.col("length").alias("context_limit"), "documents", "documents_cut",
        (1 - F.col("documents_cut") / F.lit(total["documents"])).alias("share_whole"),
        F.lit(total["tokens"]).cast("long").alias("tokens"),
        (F.lit(total["tokens"]) - F.col("_tokens") + F.col("length") * F.col("documents_cut")).cast("long").alias("tokens_kept"))
