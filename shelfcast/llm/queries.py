"""Corpus jobs: each applies one operator to a full table in the data directory and returns row-level results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.byte_bpe import ByteVocabulary, encode_and_decode
from shelfcast.llm.conversation_repair import plan_repairs, summarize_repairs
from shelfcast.llm.decontamination import find_leaks, flag_contaminated
from shelfcast.llm.katz import fit_and_score
from shelfcast.llm.language_id import fit_language_model, identify_languages
from shelfcast.llm.licenses import scan_licenses
from shelfcast.llm.near_duplicates import find_near_duplicates
from shelfcast.llm.neighbours import search_neighbours
from shelfcast.llm.prefix_trie import build_prefix_trie
from shelfcast.llm.repeats import remove_repeats
from shelfcast.llm.token_counts import PieceVocabulary, count_tokens
from shelfcast.llm.toxicity import fit_toxicity_model, score_toxicity

CONTEXT_TOKENS = 4096


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with a word-bigram Jaccard similarity of at least 0.8, and flag the first of each cluster."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=2, threshold=0.8
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning digests of the token ids and the decoded bytes."""
    vocabulary = ByteVocabulary.load(folder=tokenizer_dir)
    return encode_and_decode(
        read_table(spark, data_dir, "documents"), vocabulary
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count every document's bytes and tokens, and flag those that exceed the context window."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"),
        PieceVocabulary.load(folder=tokenizer_dir),
    )
    return counts.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each embedding whose id is a multiple of 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return search_neighbours(
        embeddings, embeddings.where(F.col("vec_id") % 20 == 0), k=20
    ).neighbours


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licence, if any, and list all the licences it mentions."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    all_licenses = F.array_join(
        F.sort_array(F.array_distinct("license_matches.license")), ", "
    )
    n_matches = F.size("license_matches").alias("n_matches")
    return scanned.select(
        "doc_id", "license", "dice", n_matches, all_licenses.alias("all_licenses")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a verbatim or paraphrased benchmark item, and report the closest match."""
    docs = read_table(spark, data_dir, "documents")
    return flag_contaminated(
        docs.select("doc_id"),
        find_leaks(docs, read_table(spark, data_dir, "benchmark")),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a third of the documents for evaluation."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", _is_in_fold(1, 3).alias("held_out")
    )
    predictions = identify_languages(
        docs, fit_language_model(docs.where(~F.col("held_out")))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a fifth of the labels for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_in_fold(0, 5)
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").where(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word passages, keeping the first occurrence, and hash each document's remaining words."""
    cleaned = remove_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), window=20
    )
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s{2,}|[\x09-\x0D]", " ")
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a Katz trigram model, holding out a tenth of the documents for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_in_fold(0, 10)
    model, scores = fit_and_score(docs, ~held_out)
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every distinct conversation prefix and the amount of text saved by deduplicating it."""
    return build_prefix_trie(read_table(spark, data_dir, "conversations")).nodes


def conversation_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each conversation's errors, and return the minimum-cost edits that make its roles alternate."""
    return summarize_repairs(plan_repairs(read_table(spark, data_dir, "conversations")))


def _is_in_fold(fold: int, n_folds: int) -> Column:
    """Test fold membership by CRC32 of `doc_id`, so other tools can reproduce the split. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
