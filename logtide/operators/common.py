"""Small DataFrame helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.functions.json import END_MARK, json_in_array


def quarantine(classified: DataFrame, folder: str | None) -> DataFrame:
    """Write the rows whose ``reason`` isn't ``ok`` to the new table ``rejected`` in ``folder``, if one is given, and return all rows."""
    if folder is not None:
        classified.filter("reason != 'ok'").write.parquet(f"{folder.rstrip('/')}/rejected")
    return classified


def evaluate_once(df: DataFrame, columns: dict) -> DataFrame:
    """Add ``columns`` (name -> Column), each evaluated exactly once per row.

    The values pass through a one-element ``explode``. A generator is an
    optimisation boundary, so the optimizer cannot copy an expensive expression
    (a JSON parse, say) into every later expression that reads it, which it may
    otherwise do once unused columns are pruned."""
    packed = F.struct(*[c.alias(n) for n, c in columns.items()])
    return df.select("*", F.explode(F.array(packed)).alias("_once")) \
        .select(*df.columns, *[F.col(f"_once.{n}").alias(n) for n in columns])


def allow_repeated_fields(spark: SparkSession) -> None:
    """Let this session parse objects that name a field twice; the last value counts. Otherwise such texts are malformed."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parsed_json(df: DataFrame, text: Column) -> DataFrame:
    """Add ``_v``, the text's value as a VARIANT, null unless the text is exactly one JSON value, and ``is_object``.

    The text is parsed once per row."""
    allow_repeated_fields(df.sparkSession)
    parsed = evaluate_once(df, {"_p": F.try_parse_json(json_in_array(text))})
    whole = F.try_variant_get(F.col("_p"), "$[1]", "string") == END_MARK
    is_object = whole & F.coalesce(text.rlike(r"^[\s]*\{"), F.lit(False))
    return parsed.select(*df.columns, F.when(whole, F.try_variant_get(F.col("_p"), "$[0]", "variant")).alias("_v"),
                         F.coalesce(is_object, F.lit(False)).alias("is_object"))
