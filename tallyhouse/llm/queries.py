"""Queries that run the corpus operators with production settings on a directory of tables.

The tables are `documents` (doc_id, text, lang, source), `labels` (doc_id, quality, toxic), `benchmark` (item_id,
text) and `pages` (page_id, url, html).
"""

from __future__ import annotations

import os
from datetime import UTC, datetime, time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    regexp_replace,
)

from tallyhouse.llm import (
    context_mixing,
    decontamination,
    jaccard,
    language,
    mixing,
    site_quality,
    token_store,
    warc,
)
from tallyhouse.llm.classifier import TextClassifier, fit_classifier
from tallyhouse.llm.quality_rules import apply_rules, fit_quality_rules
from tallyhouse.llm.token_counts import (
    longest_prefix_within,
    count_prefix_tokens,
    total_tokens,
)
from tallyhouse.llm.unigrams import score_unigrams
from tallyhouse.operators.joins import skew_join
from tallyhouse.settings import DEFAULT_AS_OF
from tallyhouse.sources.scratch import create_scratch_folder
from tallyhouse.sources.warehouse import input_path

SOURCE_WEIGHTS = (5, 2, 1)
OUTPUT_TOKENIZER, END_ID = "word_bpe_49k.json", 1
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(input_path(data_dir, name))


def plan_mix(docs: DataFrame) -> DataFrame:
    """Compute sampling rates that preserve the corpus word count, assigning `SOURCE_WEIGHTS` round-robin."""
    return mixing.compute_sampling_rates(
        mixing.assign_weights_round_robin(
            mixing.compute_source_sizes(docs, mixing.word_count()), SOURCE_WEIGHTS
        )
    )


def store_tokens(
    docs: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the documents to a token store, then read it back and return per-document metadata."""
    store_dir = output_dir or _create_temp_dir(docs.sparkSession, "tokens")
    token_store.write_tokens(
        docs, store_dir, _tokenizer(tokenizer_dir, OUTPUT_TOKENIZER), END_ID
    )
    stored = token_store.read_tokens(docs.sparkSession, store_dir)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics, and flag documents as `kept` if they pass the base rules and resemble those labeled good."""
    docs = read_table(spark, data_dir, "documents")
    results = apply_rules(
        docs,
        *fit_quality_rules(docs, _read_quality_labels(spark, data_dir).filter("label")),
    )
    return results.select(
        *(name for name in results.columns if name != "log_ratio"), "log_ratio"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's size and target."""
    docs = read_table(spark, data_dir, "documents")
    copy_counts = mixing.with_copy_counts(
        docs.select("doc_id", "source", mixing.word_count().alias("size")),
        plan_mix(docs),
    )
    return copy_counts.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "copies",
        "source",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark text, and report the matched item, position and similarity."""
    docs = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.flag_contaminated(docs, benchmark)


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to a WARC archive with deduplicated payloads, then read back the record metadata."""
    archive_dir = output_dir or _create_temp_dir(spark, "archive")
    warc.write_archive(
        read_table(spark, data_dir, "pages"),
        archive_dir,
        datetime.combine(DEFAULT_AS_OF, time(), UTC),
    )
    records = warc.read_archive(spark, archive_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as token ids, then read back each document's offset, length and checksum."""
    return store_tokens(
        read_table(spark, data_dir, "documents"), output_dir, tokenizer_dir
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents linked by at least 80% Jaccard similarity on five-word shingles."""
    return jaccard.find_similarity_groups(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each document is good and non-toxic, using `source` as host and `lang` as path."""
    classifier = _fit_quality_classifier(spark, data_dir)
    site_cols = col("source").alias("host"), col("lang").alias("path")
    return _score_quality(
        read_table(spark, data_dir, "documents").select("doc_id", "text", *site_cols),
        classifier,
        "doc_id",
    )


def page_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each page's visible text as in `document_quality`, using the host and top-level directory of its URL."""
    classifier = _fit_quality_classifier(spark, data_dir)
    text = regexp_replace(
        "html", r"(?is)(?:<(script|style|nav|title)\b.*?(?:</\1>|$)|<[^>]*+>?)\s*+", " "
    )
    site_cols = site_quality.extract_host("url").alias(
        "host"
    ), site_quality.extract_path_section("url").alias("path")
    pages = read_table(spark, data_dir, "pages").select(
        "page_id", text.alias("text"), *site_cols
    )
    return _score_quality(pages, classifier, "page_id")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with context-mixing and unigram models trained on six of seven folds."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", _is_holdout(7), "text"
    )
    train_docs = docs.filter("NOT held_out")
    model = context_mixing.learn_contexts(train_docs)
    if model.rare is None:
        return score_unigrams(
            docs, train_docs, along_with=context_mixing.build_text_scorer(spark, model)
        )
    bundled = context_mixing.assign_bundles(docs)
    context_scores = context_mixing.joined_scores(bundled, model)
    return skew_join(score_unigrams(bundled, train_docs), context_scores, "row").drop(
        "row", "bundle"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text, using a model trained on three of four folds."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", _is_holdout(4), "text", "lang"
    )
    model = language.fit_language_model(docs.filter("NOT held_out"))
    return language.with_language(docs, model).select("doc_id", "held_out", "found.*")


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the number of characters that fit within `TOKEN_LIMIT`."""
    prefix_counts = count_prefix_tokens(
        spark, _tokenizer(tokenizer_dir, COUNTING_TOKENIZER)
    ).alias("counts")
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes")
    doc_counts = read_table(spark, data_dir, "documents").select(
        "doc_id", n_bytes, prefix_counts
    )
    return doc_counts.select(
        "doc_id",
        "n_bytes",
        total_tokens("counts").alias("n_tokens"),
        (total_tokens("counts") > TOKEN_LIMIT).alias("over_limit"),
        longest_prefix_within("counts", TOKEN_LIMIT).alias("chars_within_limit"),
    )


def _is_holdout(n_folds: int) -> Column:
    """Flag one deterministic fold as held out from training. Rows with a null id are never held out."""
    return (
        (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(2).alias("held_out")
    )


def _read_quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality = 1 AND NOT toxic <=> 1 AS label"
    )


def _fit_quality_classifier(spark: SparkSession, data_dir: str) -> TextClassifier:
    return fit_classifier(
        read_table(spark, data_dir, "documents"), _read_quality_labels(spark, data_dir)
    )


def _score_quality(
    docs: DataFrame, classifier: TextClassifier, id_col: str
) -> DataFrame:
    predictions = docs.withColumn("log_odds", classifier.log_odds())
    scored = site_quality.apply_site_priors(
        predictions, classifier.positive_share, id_col
    )
    return scored.selectExpr(
        id_col,
        "score >= 0.5 AS kept",
        "score",
        "text_score",
        "host_prior",
        "path_prior",
    )


def _tokenizer(tokenizer_dir: str | None, filename: str) -> str:
    return f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{filename}"


def _create_temp_dir(spark: SparkSession, purpose: str) -> str:
    """Create a shared temporary directory that is removed when the application exits."""
    temp_dir = create_scratch_folder(spark, purpose)
    temp_dir.make_folder()
    temp_dir.remove_at_exit()
    return str(temp_dir)
