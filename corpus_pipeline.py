"""Training corpus pipeline: language filtering, near-deduplication, decontamination, PII redaction, tokenization.

Each stage consumes the output of the previous one. All stages except the last return ``DOCUMENT_COLUMNS``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size, when

from changelake.llm.bpe import encode_and_decode
from changelake.llm.decontamination import find_contamination
from changelake.llm.language import fit_language_model, identify_languages
from changelake.llm.pii import detect_pii, fit_pii_model
from changelake.llm.pii_examples import generate_synthetic_examples
from changelake.llm.queries import read_corpus_table, read_documents
from changelake.llm.simhash import drop_near_duplicates
from changelake.session import materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
MIN_LANGUAGE_SCORE = 0.5


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents with at least half their text in one of the languages learned from the labelled documents.

    Null texts and texts without letters are always dropped. If no document is labelled, all others are kept.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}")).select(*DOCUMENT_COLUMNS)
    return (
        identify_languages(docs, model)
        .filter(col("score") >= MIN_LANGUAGE_SCORE)
        .select(*DOCUMENT_COLUMNS)
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID in each near-duplicate cluster. All texts without words form one cluster."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in benchmark passages. Null and empty texts are kept."""
    annotated_docs = find_contamination(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )
    return annotated_docs.filter("not contaminated").select(*DOCUMENT_COLUMNS)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. All rows are kept; those without PII are unchanged."""
    annotated_docs = detect_pii(docs, fit_pii_model(generate_synthetic_examples(docs)))
    n_chars = when(size("pii_spans") > 0, length("redacted")).otherwise(col("n_chars"))
    return annotated_docs.withColumns(
        {"text": col("redacted"), "n_chars": n_chars}
    ).select(*DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as packed 32-bit token IDs and flag whether it round-trips. A null text has no tokens."""
    decoded = encode_and_decode(docs)
    is_lossless = col("decoded") == coalesce("text", lit(""))
    return decoded.select(
        "doc_id",
        "lang",
        "source",
        "n_tokens",
        "token_ids",
        is_lossless.alias("lossless"),
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_dedup", keep_one_of_near_copies),
    ("decontamination", drop_contaminated),
    ("pii_redaction", redact_personal_data),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing intermediate results in the shared directory.

    Extra columns are dropped, texts are never truncated, and empty input produces empty output.
    """
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
