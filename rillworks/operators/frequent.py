"""A bounded-size summary that retains all frequent words (heavy hitters).

This is the Misra-Gries summary, merged as in "Mergeable Summaries" (Agarwal et al., 2012). With
capacity `k`, counts are never overestimated, and are underestimated by at most `1 / (k + 1)` of the
total word count.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SUMMARY_SCHEMA = "word string, cnt bigint, total_words bigint"


def add_to_summary(summary: DataFrame, counts: DataFrame, capacity: int) -> DataFrame:
    """Merge exact counts (`word`, `cnt`) into a summary, returning at most `capacity` + 1 rows."""
    previous_total = summary.agg(F.max("total_words")).first()[0] or 0
    batch_total = counts.agg(F.sum("cnt")).first()[0] or 0
    merged = (
        counts.unionByName(summary.select("word", "cnt")).groupBy("word").sum("cnt")
    )
    top_words = (
        merged.toDF("word", "cnt").orderBy(F.desc("cnt"), "word").limit(capacity + 1)
    )

    global_window = Window.partitionBy()
    exceeds_capacity = F.count("cnt").over(global_window) > capacity
    decrement = F.when(exceeds_capacity, F.min("cnt").over(global_window)).otherwise(0)
    return top_words.select(
        "word",
        (F.col("cnt") - decrement).alias("cnt"),
        F.lit(previous_total + batch_total).cast("bigint").alias("total_words"),
    )


def get_frequent_words(
    summary: DataFrame, min_support: float, capacity: int
) -> DataFrame:
    """Return all words whose relative frequency may reach `min_support`, given the error bound."""
    return summary.where(
        F.col("cnt") >= (min_support - 1 / capacity) * F.col("total_words")
    )
