"""Five-stage pipeline that converts a raw corpus into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the table directory, from which it reads
``labels`` or ``benchmark`` if needed. All stages except the last preserve the input columns, including extra
columns with arbitrary names. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from roadledger.llm.decontamination import drop_contaminated
from roadledger.llm.frames import materialize_and_count
from roadledger.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from roadledger.llm.packing import pack_sequences, explode_sequences
from roadledger.llm.quality import drop_low_quality
from roadledger.llm.quality_training import train_quality_model
from roadledger.llm.queries import END_ID, PACKING_VOCABULARY
from roadledger.llm.secret_scan import redact_secrets
from roadledger.llm.tokenizer import Vocabulary
from roadledger.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive, low-quality and toxic documents, regardless of id. Null or empty text counts as short."""
    return drop_low_quality(
        docs, train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per group of near-duplicates or duplicate ids. Rows with no id or no words are retained."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text quotes a benchmark item, regardless of id. Rows with null or empty text are retained."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and update ``n_chars``. No rows are dropped, and rows without secrets are unchanged."""
    return redact_secrets(docs, length_column="n_chars")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences and return each chunk of token ``ids`` with its position.

    Null text produces only the end token.
    """
    return explode_sequences(
        pack_sequences(docs, Vocabulary.read(PACKING_VOCABULARY), END_ID)
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet for the next stage."""
    # Fail fast on a missing tokenizer file, which is otherwise not read until the last stage.
    Vocabulary.read(PACKING_VOCABULARY)
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs, _ = materialize_and_count(stage(spark, docs, sf_dir))
    return docs
