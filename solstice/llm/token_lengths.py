"""Exact histogram of encoded document lengths, and what each context limit would keep.

Documents are counted by length, so everything after the encoding works on one row per distinct
length. Suffix sums over those rows answer, for every possible context limit at once, how many
documents are cut and how many tokens remain, and from the other end the quantile of each length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from solstice.llm.byte_bpe import PATTERN, encoded_lengths
from solstice.llm.texts import saved

# Lengths that share one range: running sums are formed inside ranges and over the ranges' totals, so
# no task sees all lengths.
RANGE = 4096


def length_histogram(docs: DataFrame, ranks_path: str, pattern: str = PATTERN) -> DataFrame:
    """n_tokens and documents (how many have exactly that length); null and empty texts have 0."""
    return encoded_lengths(docs, ranks_path, pattern).groupBy("n_tokens").agg(F.count(F.lit(1)).alias("documents"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """For each length n of the histogram, read as a context limit:

    documents of exactly n tokens and their tokens; quantile, the share of documents with at most n;
    longer, the documents a limit of n cuts; kept_tokens, what remains of the corpus when every
    document is cut at n; kept_share of all tokens (null when there are none). Any limit between two
    lengths follows from the lower one: kept_tokens grows by ``longer`` per token. No documents, no rows.
    """
    rows = saved(histogram.withColumn("range", F.floor(F.col("n_tokens") / RANGE)), "lengths")
    totals = rows.groupBy("range").agg(F.sum("documents").alias("d"), F.sum(F.col("documents") * F.col("n_tokens")).alias("t"))
    above = Window.orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    ranges = totals.select(
        F.col("range").alias("__range"), F.coalesce(F.sum("d").over(above), F.lit(0)).alias("docs_above"),
        F.sum("d").over(everything).alias("all_docs"), F.sum("t").over(everything).alias("all_tokens"),
    )
    higher = Window.partitionBy("range").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    lower = Window.partitionBy("range").orderBy("n_tokens").rowsBetween(Window.unboundedPreceding, 0)
    below = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    tokens_below = totals.select(F.col("range").alias("__range"), "t").select(
        "__range", F.coalesce(F.sum("t").over(below), F.lit(0)).alias("tokens_below"))
    joined = rows.join(ranges.join(tokens_below, "__range"), F.col("range") == F.col("__range"))
    tokens = F.col("documents") * F.col("n_tokens")
    return joined.withColumns({
        "tokens": tokens,
        "longer": F.col("docs_above") + F.coalesce(F.sum("documents").over(higher), F.lit(0)),
        "tokens_upto": F.col("tokens_below") + F.sum(tokens).over(lower),
    }).withColumn("kept_tokens", F.col("tokens_upto") + F.col("longer") * F.col("n_tokens")).select(
        "n_tokens", "documents", "tokens", (1 - F.col("longer") / F.col("all_docs")).alias("quantile"), "longer", "kept_tokens",
        F.try_divide(F.col("kept_tokens"), F.col("all_tokens")).alias("kept_share"),
    )
