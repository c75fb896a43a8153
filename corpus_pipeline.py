"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``. Its output is written to Parquet and read
back as the next stage's ``docs``, so losing an executor recomputes at most part of one stage. All
stages except the last preserve the input schema, including any extra columns, and empty input
produces empty output. Every stage processes the full text and treats null text as empty.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import exact_dedup, jaccard, packing, quality, secrets
from touchline.llm.corpus import work_tables
from touchline.llm.queries import (
    END_OF_DOCUMENT_ID,
    PACKING_TOKENIZER,
    read_documents,
    get_tokenizer_path,
)
from touchline.sources.scratch import release_materialized


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out rows that fail the standard quality policy, including those with empty text.

    Each row is evaluated on its own text, including duplicate rows and rows with a null id.
    """
    return quality.filter_documents(docs, quality.STANDARD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate rows by text, ignoring whitespace.

    Keeps the row with the longest text, breaking ties by smallest id (nulls last).
    """
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each cluster of near-duplicates.

    Clusters are connected components at Jaccard similarity >= 0.8 over five-word shingles.
    Duplicate rows are kept once, and texts without words never match other documents.
    """
    return jaccard.drop_near_duplicates(docs, shingle_words=5, percent=80)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each credential with a marker and recompute ``n_chars`` where the text changed.

    No rows are dropped. Rows without secrets, including those with null text, are unchanged.
    """
    nested_df = docs.select(F.struct("*").alias("row"), "text")
    original = F.col("row")
    redacted = original.withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        redacted = redacted.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    output_row = F.when(F.col("text") != original["text"], redacted).otherwise(original)
    return secrets.redact_secrets(nested_df).select(F.inline(F.array(output_row)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2,048-token sequences and return the pieces with token ids and offsets.

    Duplicate rows and rows with a null id are included. Empty text yields only the
    end-of-document token.
    """
    tokenizer_path = get_tokenizer_path(PACKING_TOKENIZER)
    return packing.pack_documents(
        docs, tokenizer_path, END_OF_DOCUMENT_ID, sequence_length=2048
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed pieces."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        with work_tables(spark) as materialize:
            result = materialize(stage(spark, docs, sf_dir))
        release_materialized(docs)
        docs = result
    return docs
