"""One entry point per training-data operator: ``(spark, data_dir)`` to the digest of its whole result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellpulse.llm import class_lm, hnsw, line_dedup, mixing, ngram_join, quality_rules, simhash, token_records, toxicity, url_filter
from cellpulse.llm.common import is_remainder
from cellpulse.session import stored, work_dir

END_ID = 2
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    rules = spark.createDataFrame(URL_RULES, url_filter.RULE_SCHEMA)
    return url_filter.judge_urls(_table(spark, data_dir, "pages").select("page_id", "url"), rules).select(
        "page_id", "host", "path", "rule", "verdict")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document, and whether fixed limits and learned rules keep it."""
    stats = stored(quality_rules.text_statistics(_table(spark, data_dir, "documents")), "text-statistics")
    rules = quality_rules.train_rules(stats, _table(spark, data_dir, "labels"))
    failed = F.expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")
    return stats.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        failed.alias("base_failed"), (~failed & quality_rules.verdict(rules)).alias("kept"))


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log-probability by a class model of nine tenths of them."""
    held_out = is_remainder("doc_id", 10, 0)
    scored = class_lm.score_texts(_table(spark, data_dir, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = _table(spark, data_dir, "embeddings")
    return hnsw.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix by source weights takes."""
    return mixing.mix_sources(_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, its number of lines and those that repeat an earlier line of the corpus."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    gone = line_dedup.repeated_lines(docs).groupBy("doc_id").agg(F.sort_array(F.collect_list("line")).alias("removed_lines"))
    lines = docs.select("doc_id", F.coalesce(F.regexp_count("text", F.lit("\n")) + 1, F.lit(0)).alias("n_lines"))
    return lines.join(gone, "doc_id", "left").select(
        "doc_id", "n_lines", F.coalesce(F.size("removed_lines"), F.lit(0)).alias("n_removed"), "removed_lines")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, learned from labels of two thirds of them."""
    docs, held_out = _table(spark, data_dir, "documents").select("doc_id", "text"), is_remainder("doc_id", 3, 1)
    model = toxicity.train_toxicity(docs.where(~held_out), _table(spark, data_dir, "labels"))
    scored = toxicity.score_toxicity(docs, model, "score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def token_record_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token-id records, read the files back, and digest what they hold."""
    folder = work_dir(spark, "token-records")
    token_records.write_token_records(_table(spark, data_dir, "documents"), folder, END_ID)
    return token_records.read_token_records(spark, folder).select("doc_id", "start", "n_tokens", "ids_crc32")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the first document of its group of near copies."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"))


def shingle_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of word shingles and the first document of its group of similar ones."""
    return ngram_join.similar_documents(_table(spark, data_dir, "documents"))
