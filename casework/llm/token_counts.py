"""Exact counts of tokens for every context length.

The documents are counted by encoded length. Sums over that histogram from the
far end answer, for every length that occurs: how many documents are longer,
how many tokens remain if each document is cut there, and which share of the
documents fits whole. A question about a length in between is answered by the
same sums (``kept_tokens``).

Null and empty texts have length 0 and are counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casework.llm.tokens import encode
from casework.session import shared_dir

BUCKET = 1024


def length_histogram(docs: DataFrame, tokenizer: str, text_col: str = "text") -> DataFrame:
    """Documents by encoded length: n_tokens, documents."""
    return (encode(docs.select(text_col), tokenizer, text_col, "ids")
            .groupBy(F.size("ids").cast("long").alias("n_tokens")).agg(F.count("*").alias("documents")))


def suffix_sums(histogram: DataFrame) -> DataFrame:
    """For each length: totals, documents beyond it, tokens kept by a cut there, share that fits.

    Sums run inside buckets of lengths and over the buckets' totals, so that
    no task has to hold all lengths. The histogram is used twice, so it is
    written to the checkpoint folder once instead of encoding all texts again.
    """
    shared_dir(histogram.sparkSession)
    h = histogram.checkpoint().withColumn("bucket", F.floor(F.col("n_tokens") / BUCKET)).withColumn("tokens", F.col("n_tokens") * F.col("documents"))
    later = Window.orderBy(F.desc("bucket")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    buckets = h.groupBy("bucket").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t"))
    buckets = buckets.select("bucket", F.coalesce(F.sum("d").over(later), F.lit(0)).alias("docs_beyond"), F.coalesce(F.sum("t").over(later), F.lit(0)).alias("tokens_beyond"),
                             F.sum("d").over(whole).alias("all_documents"), F.sum("t").over(whole).alias("all_tokens"))
    inside = Window.partitionBy("bucket").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    return (h.join(buckets, "bucket")
            .withColumn("longer_documents", F.col("docs_beyond") + F.coalesce(F.sum("documents").over(inside), F.lit(0)))
            .withColumn("longer_tokens", F.col("tokens_beyond") + F.coalesce(F.sum("tokens").over(inside), F.lit(0)))
            .select("n_tokens", "documents", "longer_documents", "all_documents", "all_tokens",
                    (F.col("all_tokens") - F.col("longer_tokens") + F.col("n_tokens") * F.col("longer_documents")).alias("tokens_if_cut"),
                    (1 - F.col("longer_documents") / F.col("all_documents")).alias("share_that_fits")))


def kept_tokens(sums: DataFrame, limit: int) -> DataFrame:
    """Tokens left if every document is cut at ``limit``, a length of any size: one row.

    Between two lengths that occur, each longer document adds one token for
    each step of the limit.
    """
    below = sums.where(F.col("n_tokens") <= limit).agg(F.max_by(F.struct("n_tokens", "longer_documents", "tokens_if_cut"), "n_tokens").alias("b"))
    shortest = sums.agg(F.first("all_documents").alias("n"))
    return below.crossJoin(shortest).select(
        F.coalesce(F.col("b.tokens_if_cut") + (F.lit(limit) - F.col("b.n_tokens")) * F.col("b.longer_documents"), F.col("n") * limit, F.lit(0)).cast("long").alias("tokens"))


def length_quantile(sums: DataFrame, share: float) -> DataFrame:
    """The smallest length that at least ``share`` of the documents do not exceed: one row."""
    return sums.where(F.col("share_that_fits") >= share).agg(F.min("n_tokens").alias("n_tokens"))
