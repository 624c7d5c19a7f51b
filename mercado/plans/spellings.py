"""One standard spelling for every city, category and order status."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from mercado.functions.text import clean_spelling, spelling_key
from mercado.sources.tables import read_source

# Where the fields to standardise stand: field, table.
FIELDS = (("city", "shop_customers"), ("category", "shop_products"), ("status", "shop_orders"))


@F.pandas_udf(StructType([StructField("clean", StringType()), StructField("key", StringType())]))
def _forms(values: pd.Series) -> pd.DataFrame:
    clean = values.map(clean_spelling)
    return pd.DataFrame({"clean": clean, "key": clean.map(spelling_key)})


def standard_spellings(values: DataFrame) -> DataFrame:
    """``field, spelling, standard, row_count`` for the columns ``field`` and ``spelling``.

    Values are counted first, so Unicode rules are applied once to each distinct spelling
    and never to every row.  Spellings that differ only in white space, normalisation or case
    share the clean form that most rows have.
    """
    counted = values.where(F.col("spelling").isNotNull()).groupBy("field", "spelling").agg(F.count(F.lit(1)).alias("row_count"))
    forms = counted.withColumn("forms", _forms("spelling")).select("field", "spelling", "row_count", "forms.*")
    rows = forms.groupBy("field", "key", "clean").agg(F.sum("row_count").alias("rows"))
    # Text compares by code point, so the least pair has the most rows and the first form.
    best = rows.groupBy("field", "key").agg(F.min(F.struct(-F.col("rows"), "clean")).alias("best"))
    return forms.join(best, ["field", "key"]).select("field", "spelling", F.col("best.clean").alias("standard"), "row_count")


def shop_standard_spellings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The standard spelling of every city, category and order status in the shop's tables."""
    parts = [read_source(spark, source_dir, table).select(F.lit(field).alias("field"), F.col(field).alias("spelling")) for field, table in FIELDS]
    return standard_spellings(parts[0].union(parts[1]).union(parts[2]))
