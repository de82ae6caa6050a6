"""Pipeline that converts raw documents into token files for training.

Each stage takes a SparkSession, the previous stage's output, and the directory of the other input tables. All but
the last return rows of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm import decontamination, jaccard, language, mixing
from tallyhouse.llm.queries import plan_mix, read_table, store_tokens
from tallyhouse.sources.scratch import IterationCheckpoints


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or cannot be confidently assigned to one of the corpus languages."""
    return language.filter_by_language_score(docs, language.fit_language_model(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest ID in each group."""
    return jaccard.deduplicate_by_group(docs, jaccard.find_similarity_groups(docs))


def drop_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Decontaminate the corpus by dropping documents that quote a benchmark item."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share. Repeated documents keep their ID."""
    return mixing.resample_documents(docs, plan_mix(docs))


def write_token_files(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each row as token IDs and return its location, length and checksum as read back from the output."""
    return store_tokens(docs, output_dir)


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", drop_near_copies),
    ("decontamination", drop_benchmark_quotes),
    ("source_mixing", mix_sources),
    ("token_output", write_token_files),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, checkpointing each stage's output to Parquet.

    Token files are written to `output_dir`. If it is omitted, they are kept only for the lifetime of the application.
    """
    docs = read_table(spark, sf_dir, "documents")
    checkpoints = IterationCheckpoints("corpus")
    for _, stage in STAGES:
        options = {"output_dir": output_dir} if stage is write_token_files else {}
        docs = checkpoints.write(stage(spark, docs, sf_dir, **options))
    return docs
