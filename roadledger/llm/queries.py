"""Queries that run each operator with production settings on a full table from a directory of Parquet tables.

The tables are ``documents (doc_id, text, source)``, ``labels (doc_id, quality, toxic)``, ``benchmark (item_id,
text)`` and ``pages (page_id, url, html)``. Results contain digests instead of large texts and id arrays, so runs can
be compared cheaply. Where DuckDB can express a query, a ``*_SQL`` constant holds the reference SQL used by the tests.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.llm.decontamination import contamination_report
from roadledger.llm.language_model import score_texts, train_language_model
from roadledger.llm.main_text import extract_main_text, label_by_markup, learn_weights
from roadledger.llm.near_duplicates import SimilarityConfig, cluster_near_duplicates
from roadledger.llm.packing import pack_sequences, explode_sequences
from roadledger.llm.quality import score_quality
from roadledger.llm.quality_training import train_quality_model
from roadledger.llm.repeated_passages import remove_repeated_passages
from roadledger.llm.secret_scan import DETECTORS, scan_secrets
from roadledger.llm.token_counts import count_tokens
from roadledger.llm.tokenizer import Vocabulary
from roadledger.llm.url_filter import (
    StaticRule,
    classify_urls,
    mine_block_rules,
    url_path,
    url_tokens,
)
from roadledger.sources.tables import read_table

COUNTING_VOCABULARY = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
PACKING_VOCABULARY = "word_bpe_49k.json"
END_ID = 2
LISTED_RULES = (
    StaticRule("allow", "org", "/"),
    StaticRule("block", "example.org", "/es/"),
    StaticRule("block", "example.org", "/en/1"),
    StaticRule("allow", "com", "/fr/"),
    StaticRule("block", "com", "/de/"),
)
# Hostname keywords that indicate gambling, adult, drug and advertising sites.
ABUSE_WORDS = "ads adult bets betting casino escort gambling pills poker porn spam viagra xxx".split()

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.85 on three-word shingles."""
    return cluster_near_duplicates(
        read_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=3, threshold=0.85),
    )


NEAR_DUPLICATE_CLASSES_SQL = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id,
           regexp_extract_all(translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'), {_WORD_PATTERN}) AS words
    FROM documents),
sets AS (
    SELECT doc_id, generate_series(1, greatest(len(words) - 2, least(len(words), 1))) AS starts,
           list_distinct([array_to_string(words[i:i + 2], ' ') FOR i IN starts]) AS shingles
    FROM texts),
elements AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM elements a JOIN elements b USING (shingle)
    GROUP BY one, other, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
reached AS (
    SELECT doc_id, doc_id AS one FROM documents UNION SELECT doc_id, other FROM reached JOIN links USING (one))
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(one) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)"""


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens of each document and flag those exceeding the 512-token context limit."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), Vocabulary.read(COUNTING_VOCABULARY)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify pages as allowed or blocked using the static rules, falling back to rules mined from labelled URLs."""
    pages = read_table(spark, data_dir, "pages")
    mined_rules = mine_block_rules(
        label_urls(pages, read_table(spark, data_dir, "labels"))
    )
    return classify_urls(pages, mined_rules, LISTED_RULES)


def label_urls(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``url, blocked`` for every page; ``blocked`` is null when no label is available.

    Pages are joined to labels using the number in the URL path as the document id, and are labelled blocked if that
    document is toxic or low quality. An abuse keyword in the hostname acts as a weak label for blocking.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        F.expr("max(greatest(quality = 0, toxic = 1)) AS bad")
    )
    urls_with_ids = pages.select(
        "url",
        F.regexp_extract(url_path("url"), r"/(\d+)", 1)
        .try_cast("long")
        .alias("doc_id"),
    )
    has_abuse_word = F.arrays_overlap(
        url_tokens("url"), F.lit([f"host:{word}" for word in ABUSE_WORDS])
    )
    return urls_with_ids.join(doc_labels, "doc_id", "left").select(
        "url", (has_abuse_word | F.col("bad")).alias("blocked")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize secrets per document: counts and a digest for the base kinds, all spans, and live/example counts."""

    def count_sql(field: str, value: str) -> str:
        return f"bigint(size(filter(secrets, secret -> secret.{field} = '{value}'))) AS n_{value}"

    def format_spans_sql(secrets: str) -> str:
        return f"array_join(transform({secrets}, secret -> concat_ws(':', secret.kind, secret.start, secret.end)), ',')"

    return scan_secrets(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        *(count_sql("kind", detector.kind) for detector in DETECTORS if detector.base),
        f"sha2({format_spans_sql('filter(secrets, secret -> secret.base)')}, 256) AS base_sha256",
        f"{format_spans_sql('secrets')} AS spans",
        count_sql("status", "live"),
        count_sql("status", "example"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, allowing edits to up to 20% of an item's words."""
    return contamination_report(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 35-word windows and return word counts and a digest of each document's remaining text."""
    trimmed = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=35
    )
    normalized_text = F.trim(F.regexp_replace("text", r"\s(?:\s+|(?<! ))", " "))
    return trimmed.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


REMOVE_REPEATED_PASSAGES_SQL = f"""
WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_WORD_PATTERN}) AS words FROM documents),
places AS (SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts),
windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 35 THEN string_agg(word, ' ') OVER ahead END AS passage
    FROM places WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)),
counted AS (SELECT *, count(passage) OVER (PARTITION BY passage) > 1 AS recurs FROM windows),
judged AS (SELECT *, bool_or(recurs) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS goes FROM counted)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (goes) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id"""


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using weights learned from pages whose markup identifies the main content."""
    pages = read_table(spark, data_dir, "pages")
    texts = extract_main_text(pages, learn_weights(label_by_markup(pages)))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the rules and the model trained on the labels."""
    docs = read_table(spark, data_dir, "documents")
    return score_quality(
        docs, train_quality_model(docs, read_table(spark, data_dir, "labels"))
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a model trained with 20% of the documents held out.

    Documents with a null id are never held out.
    """
    held_out_sql = "crc32(string(doc_id)) % 5 <=> 1 AS held_out"
    docs = read_table(spark, data_dir, "documents").selectExpr(
        "doc_id", held_out_sql, "text"
    )
    model = train_language_model(docs.filter("NOT held_out"))
    train_tokens = F.lit(int(model.tokens.sum())).cast("long").alias("train_tokens")
    scores = score_texts(docs, model, carry=["doc_id", "held_out"])
    return scores.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences and return each piece's position and a checksum of its token ids."""
    docs = read_table(spark, data_dir, "documents")
    return explode_sequences(
        pack_sequences(docs, Vocabulary.read(PACKING_VOCABULARY), END_ID)
    ).drop("ids")
