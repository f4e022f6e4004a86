"""Preprocess raw documents into token ids for language model training.

Each stage takes a session, the previous stage's output and the data directory. Its result is written as Parquet
to the shared checkpoint directory and read back, so losing an executor never recomputes an earlier stage.

Text is never truncated, extra columns are preserved regardless of name, and empty input produces empty output.
Rows with a null id or language get no special handling. The second stage keeps one of each set of duplicate rows.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmend.llm.bpe import BytePairCodec, vocabulary_path
from wattmend.llm.decontamination import Decontaminator
from wattmend.llm.language import LanguageIdentifier
from wattmend.llm.pii import PiiTagger
from wattmend.llm.pii_examples import generate_training_examples
from wattmend.llm.queries import RANK_FILE, table
from wattmend.llm.simhash import SimHash
from wattmend.sources.scratch import new_scratch_path, scratch_scope
from wattmend.sources.tables import write_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the corpus's labelled languages, including those with no letters."""
    return LanguageIdentifier.fit(docs).keep(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of exact and near duplicates."""
    return SimHash(shingle_words=3, max_distance=2).deduplicate(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return Decontaminator(table(spark, sf_dir, "benchmark")).drop_documents(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with a placeholder for its type and recompute ``n_chars``. No documents are dropped."""
    redacted_df = PiiTagger.fit(generate_training_examples(spark)).redact(docs)
    return redacted_df.withColumn("n_chars", F.length("text").cast("long"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``round_trips`` (whether they decode back to the text) and ``n_tokens`` (0 for null text)."""
    encoded_df = BytePairCodec.load(vocabulary_path(RANK_FILE)).encode_checked(docs)
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("pii", mask_personal_data),
    ("byte_level_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, releasing scratch tables after each stage."""
    docs = table(spark, sf_dir, "documents")
    for stage_name, apply_stage in STAGES:
        output_path = new_scratch_path(spark, stage_name)
        with scratch_scope(spark):
            docs = write_table(apply_stage(spark, docs, sf_dir), output_path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output_dir", help="a new folder for the kept documents and their token ids"
    )
    args = parser.parse_args()
    spark = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    run(spark, args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
