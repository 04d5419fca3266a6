"""The operators applied to whole tables: functions of (session, folder of tables)."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import casework
from casework.llm import (bpe, chat, decontamination, exact_duplicates, importance, main_text, near_duplicates, neighbours, packing, quality,
                          repeated_passages, token_counts, tokens, whitening)
from casework.session import shared_dir

SEQUENCE_TOKENS = 2048


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One of the folder's tables; workers will import this package from where the session did."""
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(casework.__file__).parents[1]))
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary(name: str = "word_bpe_49k.json") -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    docs = table(spark, folder, "documents").select("doc_id", "text").withColumn("text_sha256", F.sha2(F.coalesce("text", F.lit("")), 256))
    return exact_duplicates.mark_copies(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def held_out(id_col: str = "doc_id") -> F.Column:
    """The third of the documents that no model learns from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1


def quality_model(spark: SparkSession, folder: str) -> quality.QualityModel:
    """A model fitted on the labelled documents that aren't held out."""
    return quality.train(table(spark, folder, "documents"), table(spark, folder, "labels").where(~held_out()))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that a document is good text."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    scored = quality.score(docs, quality_model(spark, folder))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return packing.pack(docs, SEQUENCE_TOKENS, keep_ids=False, encode=tokens.encoder(spark, vocabulary()))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    ids = bpe.encode(table(spark, folder, "documents").select("doc_id", "text"), vocabulary())
    return bpe.decode(ids, vocabulary()).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without the passages that earlier ones hold."""
    cut = repeated_passages.remove_repeats(table(spark, folder, "documents").select("doc_id", "text"))
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t-\r]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share nine tenths of their three-word shingles."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"), words_per_gram=3, percent=90)


def context_limits(spark: SparkSession, folder: str) -> DataFrame:
    """For every document length: tokens kept and documents that fit if texts are cut there."""
    return token_counts.suffix_sums(token_counts.length_histogram(table(spark, folder, "documents"), vocabulary()))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract(table(spark, folder, "pages")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return neighbours.nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Digests of every conversation (conv_id, turn, role, text) as read back from its training sequence."""
    turns = chat.read_back(chat.format_conversations(rows, vocabulary("byte_bpe_50k.json")), vocabulary("byte_bpe_50k.json"))
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return turns.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(listed, 256).alias("turns_sha256"), F.length("loss_text").cast("long").alias("loss_chars"),
                        F.sha2("loss_text", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"))


def towards_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn so that their words resemble those of the benchmark."""
    return importance.resample(table(spark, folder, "documents"), table(spark, folder, "benchmark"), percent=10, min_words=20, seed=2024)


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Which benchmark items each document gives away, and how many of its words they cover."""
    found = decontamination.find_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"), window=10)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def whitened_vectors(spark: SparkSession, folder: str, components: int = 4) -> DataFrame:
    """The leading uncorrelated components of every embedding, in steps of 1/256 and fitted on different vectors."""
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 256))
    rows = whitening.usable(table(spark, folder, "embeddings"), "embedding").select("vec_id", steps.alias("x"))
    shared_dir(spark)
    distinct = rows.select("x").distinct().checkpoint()
    model = whitening.fit(distinct, "x", components)
    apart = F.zip_with("x", F.array(*(F.lit(int(s)) for s in model.total)).cast("array<bigint>"), lambda x, s: F.try_subtract(F.try_multiply(F.lit(model.n), x), s))
    far = F.aggregate(apart, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    share = F.array(*(F.lit(float(e)) for e in model.explained())).cast("array<double>")
    white = whitening.whiten(rows.withColumn("deviation", far), model, "x")
    return white.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(share, F.col("place")).alias("explained"), F.lit(whitening.identity_error(distinct, model, "x")).alias("identity_error"))
