"""Jobs of ``(spark, data_dir)`` that apply the corpus operators to whole tables."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tirelake.llm import (chat_format, decontamination, likelihood, line_dedup, mixing, near_duplicates, quality,
                          resampling, token_files, top_products, toxicity, turn_trie, url_filter)
from tirelake.llm.text import fold
from tirelake.session import scratch_path

# Hosts and folders that a page's URL may lie below; the longest one that fits decides.
URL_RULES = (("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block"))
COPY_SHINGLE_WORDS = 4
VECTOR_SCALE = 256
# A tokenizer that drops white space, in the folder named by TOKENIZER_DIR.
TOKENIZER = "word_bpe_49k.json"
END_ID = 1


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _held_out(folds: int, fold_number: int) -> Column:
    return F.coalesce(fold(F.col("doc_id"), folds) == fold_number, F.lit(False))


def _labels(spark: SparkSession, data_dir: str, label: str, folds: int, held_out: int) -> DataFrame:
    """Labels that a model may learn from: those of all folds but one."""
    return (_table(spark, data_dir, "labels").filter(fold(F.col("doc_id"), folds) != held_out)
            .select("doc_id", F.col(label).alias("label")))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document comes from benchmark items, and from which."""
    found = decontamination.find_contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        decontamination.is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"), "spans")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learnt from three quarters of the labels."""
    docs = _table(spark, data_dir, "documents")
    model = quality.train_quality(docs, _labels(spark, data_dir, "quality", 4, 2))
    return quality.score_quality(docs, model).select(
        "doc_id", _held_out(4, 2).alias("held_out"), "score", (F.col("score") >= quality.GOOD_SCORE).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learnt from four fifths of the labels."""
    docs = _table(spark, data_dir, "documents")
    model = toxicity.train_toxicity(docs, _labels(spark, data_dir, "toxic", 5, 0))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", _held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages that an earlier one holds."""
    return line_dedup.drop_repeated_lines(_table(spark, data_dir, "documents"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates of every document, and whether it is the one to keep."""
    groups = near_duplicates.near_duplicate_groups(_table(spark, data_dir, "documents"), words=COPY_SHINGLE_WORDS)
    return groups.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(_table(spark, data_dir, "pages"), rules)


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Digests of every conversation as read back from the chat template."""
    chats = chat_format.format_chats(chat_format.conversations_to_records(conversations))
    read = chats.select("conv_id", "formatted", chat_format.read_turns(F.col("formatted")).alias("turns"),
                        chat_format.read_trained_text(F.col("formatted"), F.col("loss_spans")).alias("trained"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document go into a mix of all sources by weight."""
    mixed = mixing.mix(_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors of largest inner product for every fiftieth vector."""
    finite = "embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('Infinity'))"
    vectors = _table(spark, data_dir, "embeddings").filter(finite).select("vec_id", F.transform(
        "embedding", lambda x: F.floor(x.cast("double") * VECTOR_SCALE)).alias("vector"))
    return top_products.top_products(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def text_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely a byte model finds every document, learnt from nine tenths of them."""
    return likelihood.text_likelihood(_table(spark, data_dir, "documents"), _held_out(10, 0))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much every document reads like the benchmark, and the tenth drawn by that weight."""
    ranked = resampling.rank_by_importance(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), longest=1)
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")


def stored_token_ids(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Write all documents as token ids and tell what the files hold of each.

    The files go to ``out_dir``, or else to a new folder below the shared checkpoint folder.
    """
    definition = Path(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)).read_text(encoding="utf-8")
    path = out_dir or scratch_path(spark, "token-ids")
    token_files.write_token_ids(_table(spark, data_dir, "documents"), path, definition, END_ID, by_word=True)
    return token_files.read_token_ids(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def shared_beginnings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every beginning that conversations share, with a digest of the ids that end there."""
    nodes, ends = turn_trie.turn_trie(turns, conversations)
    return (nodes.join(turn_trie.end_digests(ends), ["conv_id", "depth"], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_bytes").alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
