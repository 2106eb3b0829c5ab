"""Corpus pipeline: language filtering, near-duplicate and substring deduplication, decontamination and tokenization.

Each stage takes a Spark session, the output of the previous stage, and the data directory. All stages process the
full text, ignore extra columns regardless of name, pass through a null `source` or `n_chars`, and return an empty
DataFrame for empty input.
"""

from __future__ import annotations

import argparse
import warnings
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.byte_bpe import ByteVocabulary, encode_and_decode
from shelfcast.llm.decontamination import drop_contaminated, find_leaks
from shelfcast.llm.language_id import (
    UNDETERMINED,
    fit_language_model,
    has_letter,
    identify_languages,
)
from shelfcast.llm.near_duplicates import drop_near_duplicates
from shelfcast.llm.queries import read_table
from shelfcast.llm.repeats import remove_repeats
from shelfcast.session import build_session
from shelfcast.storage.folder import HadoopFolder
from shelfcast.storage.scratch import create_scratch_dir

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the labelled documents and set `lang` to the predicted language.

    Drops documents that match no known language, null texts and texts without a letter. Each row is classified by
    text only, including duplicates and rows with a null id or `lang`. Ties are broken by language name. If no text
    has a `lang` to train on, warns and keeps every text that contains a letter, labelled "und".
    """
    model = fit_language_model(docs)
    if not model.profiles:
        warnings.warn(
            "no document has a language to learn from, so none is rejected for its language",
            stacklevel=2,
        )
        return (
            docs.where(has_letter("text"))
            .withColumn("lang", F.lit(UNDETERMINED))
            .select(DOCUMENT_COLUMNS)
        )
    identified_df = identify_languages(docs, model).where(~F.col("rejected"))
    return identified_df.withColumn("lang", F.col("lang_pred")).select(DOCUMENT_COLUMNS)


def keep_first_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates at 80% similarity of five-word shingles, keeping the lowest id in each cluster.

    Null and blank texts never match and are kept. Rows with a null id are dropped, and identical rows are deduplicated.
    """
    return drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), shingle_words=5, threshold=0.8
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 20 or more words that occurred earlier, and drop documents that lose all their words.

    Null, empty and shorter texts are unchanged. Duplicate rows count as repeats, and null ids are ordered last.
    """
    has_removals = F.col("n_removed") > 0
    cleaned_df = remove_repeats(docs.select(DOCUMENT_COLUMNS), window=20)
    cleaned_df = cleaned_df.where(
        ~has_removals | (F.col("n_removed") < F.col("n_words"))
    )
    n_chars = F.when(has_removals, F.length("text")).otherwise(F.col("n_chars"))
    return cleaned_df.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table. All others, including null texts, are kept.

    Rows that share an id, or have a null id, are kept or dropped together. An empty benchmark drops nothing.
    """
    return drop_contaminated(
        docs.select(DOCUMENT_COLUMNS),
        find_leaks(docs, read_table(spark, sf_dir, "benchmark")),
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text and flag whether its token ids decode back to it. Null text is treated as empty.

    Returns one row per input row, including duplicates and rows with a null id.
    """
    return encode_and_decode(docs, ByteVocabulary.load()).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias(
            "round_trip_ok"
        ),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_first_of_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("byte_bpe", tokenize),
]


def run(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None, resume: bool = False
) -> DataFrame:
    """Run all stages on the documents table, each reading the previous Parquet output, and return the final output.

    Stages write to new directories under `out_dir` (default: a scratch directory). Empty input gives empty outputs.
    A completed stage writes a `<stage>.done` marker containing its directory name. With `resume`, a run on the same
    input continues after the last completed stage; an interrupted stage's output is left in place and never read.
    """
    output_folder = HadoopFolder(spark, out_dir or create_scratch_dir(spark))
    docs = read_table(spark, sf_dir, "documents")
    existing_names = output_folder.names()
    if not resume and any(name in existing_names for name, _ in STAGES):
        raise FileExistsError(
            f"{output_folder.path} holds an earlier run; resume it or name a new folder"
        )
    for name, stage in STAGES:
        marker_file = f"{name}.done"
        if marker_file not in existing_names:
            stage_dir = f"{name}-{uuid4().hex}" if name in existing_names else name
            stage(spark, docs, sf_dir).write.parquet(
                f"{output_folder.path}/{stage_dir}"
            )
            output_folder.add_text(marker_file, stage_dir)
        docs = spark.read.parquet(
            f"{output_folder.path}/{output_folder.read_text(marker_file)}"
        )
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and print the output's document and token counts per language."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data-dir", required=True, help="folder of the documents and benchmark tables"
    )
    parser.add_argument(
        "--out-dir", required=True, help="folder for the output of each stage"
    )
    parser.add_argument(
        "--resume",
        action="store_true",
        help="go on after the last stage that an earlier run finished",
    )
    options = parser.parse_args(argv)
    encoded_df = run(build_session(), options.data_dir, options.out_dir, options.resume)
    encoded_df.groupBy("lang").agg(
        F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    ).sort("lang").show()


if __name__ == "__main__":
    main()
