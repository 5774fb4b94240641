"""Interpolated modified Kneser-Ney models over bytes (Chen and Goodman, 1998), estimated in Spark SQL.

Each n-gram is packed into an integer: the lowest byte is the predicted byte and the higher bytes are its
context. Multiple models are estimated at once, keyed by the ``model`` column. Group sizes are bounded by
the alphabet: a context has at most 256 continuations, and an n-gram at most 256 left extensions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skerry.llm.tables import get_shuffle_partitions
from skerry.operators.lookup import Lookup
from skerry.operators.relational import union_all
from skerry.workspace import pin

ALPHABET_SIZE = 256

# Standard discounts for counts of 1, 2 and 3+, used when there is too little data to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


def compute_ngram_probabilities(ngrams: DataFrame, order: int) -> DataFrame:
    """Compute the ``probability`` of the last byte of each ``gram`` given its context, per ``model``.

    ``ngrams`` holds distinct n-grams of ``order`` bytes, with their frequency in the model's training text
    (``count``) and in the text to be scored (``uses``). Either may be 0, and ``uses`` is passed through.
    Unseen n-grams back off to lower orders, and finally to the uniform distribution.
    """
    terms = pin(_compute_interpolation_terms(_compute_adjusted_counts(ngrams, order)))
    probs = terms.filter("n = 1").withColumn(
        "probability", F.col("own") + F.col("passed_on") / ALPHABET_SIZE
    )
    for n in range(2, order + 1):
        lower_order = probs.select(
            "model", F.col("gram").alias("suffix"), F.col("probability").alias("lower")
        )
        current_order = terms.filter(F.col("n") == n).withColumn(
            "suffix", _last_bytes(n - 1)
        )
        probs = current_order.join(lower_order.hint("merge"), ["model", "suffix"])
        probs = probs.withColumn(
            "probability", F.col("own") + F.col("passed_on") * F.col("lower")
        )
    return probs.select("model", "gram", "uses", "probability")


def _last_bytes(n: int) -> Column:
    return F.col("gram").bitwiseAND(ALPHABET_SIZE**n - 1)


def _compute_adjusted_counts(ngrams: DataFrame, order: int) -> DataFrame:
    """Count the n-grams of every order ``n``. Lower orders use continuation counts (distinct preceding bytes)."""
    counts_by_order = [pin(ngrams).withColumn("n", F.lit(order))]
    for n in range(order - 1, 0, -1):
        by_suffix = counts_by_order[-1].groupBy("model", _last_bytes(n).alias("gram"))
        continuation_counts = by_suffix.agg(
            F.count_if(F.col("count") > 0).alias("count")
        )
        counts_by_order.append(
            continuation_counts.withColumns({"uses": F.lit(0), "n": F.lit(n)})
        )
    return counts_by_order[0].unionByName(
        pin(
            union_all(counts_by_order[1:]).coalesce(
                get_shuffle_partitions(ngrams.sparkSession)
            )
        )
    )


def _estimate_discounts(adjusted_counts: DataFrame) -> DataFrame:
    """Estimate the discounts for counts 0 to 3 from the counts of counts, per model and order."""
    counts_of_counts = {
        count: F.count_if(F.col("count") == count) for count in range(1, 5)
    }
    scale = F.try_divide(
        counts_of_counts[1], counts_of_counts[1] + 2 * counts_of_counts[2]
    )
    discounts = [F.lit(0.0)]
    for count, fallback in enumerate(_FALLBACK_DISCOUNTS, 1):
        estimate = count - (count + 1) * scale * F.try_divide(
            counts_of_counts[count + 1], counts_of_counts[count]
        )
        discounts.append(
            F.when((estimate > 0) & (estimate < count), estimate).otherwise(fallback)
        )
    return adjusted_counts.groupBy("model", "n").agg(
        F.array(*discounts).alias("discounts")
    )


def _compute_interpolation_terms(adjusted_counts: DataFrame) -> DataFrame:
    """Compute each n-gram's discounted probability (``own``) and its context's backoff weight (``passed_on``)."""
    count = F.col("count")
    discounts = F.col("discounts")
    context_window = Window.partitionBy("model", "n", F.shiftright("gram", 8))
    count_bucket = F.least(count, F.lit(3)).cast("int")
    bucket_sizes = {
        f"with_{bucket}": F.count_if(count_bucket == bucket).over(context_window)
        for bucket in (1, 2, 3)
    }
    with_context_stats = adjusted_counts.withColumns(
        {"total": F.sum(count).over(context_window), **bucket_sizes}
    )

    total_discount = sum(
        discounts[bucket] * F.col(col_name)
        for bucket, col_name in enumerate(bucket_sizes, 1)
    )
    discounted_prob = F.coalesce(
        F.try_divide(count - discounts[count_bucket], "total"), F.lit(0.0)
    )
    backoff_weight = F.coalesce(F.try_divide(total_discount, "total"), F.lit(1.0))
    joined = Lookup(_estimate_discounts(adjusted_counts), ["model", "n"]).join(
        with_context_stats
    )
    return joined.select(
        "model",
        "n",
        "gram",
        "uses",
        discounted_prob.alias("own"),
        backoff_weight.alias("passed_on"),
    )
