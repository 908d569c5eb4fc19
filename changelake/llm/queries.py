"""Queries that run each corpus operator on its full table in a data directory and return a compact report."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    posexplode_outer,
    sha2,
    size,
    transform,
)

from changelake.llm import (
    bpe,
    decontamination,
    language,
    pii,
    repeats,
    simhash,
    token_counts,
    top_k,
    toxicity,
    warc,
)
from changelake.llm.pii_candidates import RULE_BASED_KINDS
from changelake.llm.pii_examples import generate_synthetic_examples
from changelake.session import spread, new_work_dir

QUERY_STEP = 20
NUM_NEIGHBOURS = 20
QUANTIZATION_SCALE = 64


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_corpus_table(spark, data_dir, "documents"), "doc_id")


def sentence_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per sentence. A token that crosses a boundary counts toward the sentence with most of its characters."""
    counts = token_counts.count_tokens(
        read_documents(spark, data_dir), token_counts.sections("text")
    )
    exploded_sections = posexplode_outer("sections").alias("sentence", "section")
    return counts.select(
        "doc_id", col("n_tokens").alias("doc_tokens"), exploded_sections
    ).select(
        "doc_id",
        "sentence",
        "section.start",
        "section.end",
        coalesce(col("section.n_tokens").cast("long"), lit(0)).alias("n_tokens"),
        coalesce("section.n_crossing", lit(0)).alias("n_crossing"),
        "doc_tokens",
    )


def document_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of the rule-based spans, plus a list of all spans."""
    docs = read_documents(spark, data_dir)
    detections = pii.detect_pii(
        docs, pii.fit_pii_model(generate_synthetic_examples(docs))
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return detections.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in RULE_BASED_KINDS
        ),
        sha2(format_spans(filter_spans(*RULE_BASED_KINDS)), 256).alias("base_sha256"),
        format_spans(col("pii_spans")).alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and language spans, holding out a third of the documents from training."""
    held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    docs = read_documents(spark, data_dir).withColumn("held_out", held_out)
    predictions = language.identify_languages(
        docs, language.fit_language_model(docs.filter("not held_out"))
    )
    spans = transform(
        "lang_spans",
        lambda span: concat_ws(":", span["lang"], span["start"], span["end"]),
    )
    return predictions.select(
        "doc_id",
        "held_out",
        "lang_pred",
        "score",
        array_join(spans, ",").alias("spans"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives in the shared directory, then read them back and report each record."""
    archive_dir = new_work_dir(spark)
    warc.write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    records = warc.read_archives(spark, archive_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document overlaps the benchmark, and which benchmark items it matches."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(
        read_documents(spark, data_dir), benchmark
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, categories: Sequence[str] = ("toxic",)
) -> DataFrame:
    """Predict per-document probabilities for ``categories``: label columns in classifier chain order, broadest last."""
    docs = read_documents(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    return toxicity.toxicity_report(
        docs,
        toxicity.sample_labelled_examples(docs, labels.select("doc_id", *categories)),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 20th vector, find the 20 other vectors with the highest inner product after quantization."""
    vector = top_k.quantize("embedding", QUANTIZATION_SCALE).alias("vector")
    vectors = read_corpus_table(spark, data_dir, "embeddings").select("vec_id", vector)
    return top_k.top_k(
        vectors.filter(col("vec_id") % QUERY_STEP == 0), vectors, NUM_NEIGHBOURS
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what substring deduplication with a 100-byte window removes from each document."""
    removed_bytes = aggregate(
        "removed",
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return repeats.remove_duplicate_substrings(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each document through BPE and report digests of the token IDs and the decoded text."""
    return bpe.encode_and_decode(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest document ID in its near-duplicate group."""
    groups = simhash.find_near_duplicates(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))
