"""Score texts with a neural language model trained on the corpus itself.

Tokens are ASCII-lowercased words followed by one end token. The corpus vocabulary is unbounded, so token
probabilities are factored by class. The log-bilinear network predicts a symbol, which is either a frequent word
or a class of the remaining words grouped by suffix. Within a class, probability is distributed by exact word
counts over all training texts, with some mass reserved for out-of-vocabulary words.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadledger.llm import spans
from roadledger.llm.arrays import HashTable, mix64, owners, segment_sums
from roadledger.llm.frames import (
    carried,
    materialize_and_count,
    unpack_passthrough_columns,
)
from roadledger.llm.log_bilinear import Parameters, Scorer, Trainer
from roadledger.llm.tasks import (
    annotate_rows,
    map_batches,
    map_partitions,
    tree_aggregate,
)

# Additive smoothing pseudocount, which is also the count of an out-of-vocabulary word.
SMOOTHING = 0.5
# Texts are hashed into 16 shards. Worker models are averaged after the first, fourth and last shard.
_ROUND_ENDS = (0, 1, 4, 16)
_SMALLEST_STEP, _LARGEST_STEP = 512, 4096


@dataclass(frozen=True, eq=False)
class Lexicon:
    """The most frequent words, with ``ranks`` keyed by word hash and ``counts`` indexed by rank.

    The top ``own_symbols`` words each have a dedicated symbol, followed by the suffix ``classes`` and the end token.
    """

    ranks: HashTable
    counts: np.ndarray
    own_symbols: int
    classes: int

    @property
    def end(self) -> int:
        return self.own_symbols + self.classes

    def look_up(self, words: spans.Spans) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's rank (``HashTable.ABSENT`` if it is not in the lexicon) and symbol."""
        ranks = self.ranks.get(words.hashes())
        last = words.data[words.ends - 1]
        prev = words.data[np.maximum(words.ends - 2, words.starts)]
        classes = (
            mix64(prev.astype(np.uint64) << np.uint64(8) | last)
            % np.uint64(self.classes)
        ).view(np.int64)
        return ranks, np.where(
            (ranks >= 0) & (ranks < self.own_symbols), ranks, self.own_symbols + classes
        )

    def examples(
        self, symbols: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return token contexts, targets and per-text bounds. Each text's initial context is two end tokens."""
        targets = np.insert(symbols, bounds[1:], self.end)
        prev1 = np.roll(targets, 1)
        prev2 = np.where(prev1 == self.end, self.end, np.roll(targets, 2))
        return np.stack([prev2, prev1]), targets, bounds + np.arange(len(bounds))


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Network parameters, lexicon, training word counts (``text, count``), and token and type counts per symbol."""

    parameters: Parameters
    lexicon: Lexicon
    word_counts: DataFrame
    tokens: np.ndarray
    types: np.ndarray


def train_language_model(
    docs: DataFrame,
    own_symbols: int = 1536,
    classes: int = 511,
    embedding_dim: int = 16,
    lexicon_words: int = 250_000,
) -> LanguageModel:
    """Train for one epoch on the ``text`` column. Null text is treated as empty, and rows are not deduplicated.

    Counts for at most ``lexicon_words`` words are broadcast and the rest are joined; this limit does not affect
    the scores. With no training text, the model assigns roughly equal probability to all classes.
    """
    texts = docs.select("text")
    word_counts, _ = materialize_and_count(_count_words(texts))
    lexicon = _build_lexicon(
        word_counts, max(lexicon_words, own_symbols), own_symbols, classes
    )
    lexicon_bc = docs.sparkSession.sparkContext.broadcast(lexicon)
    token_counts, type_counts = _count_symbols(word_counts, lexicon_bc)
    frequencies = (token_counts + SMOOTHING) / (token_counts + SMOOTHING).sum()

    params = Parameters.initial(frequencies, embedding_dim)
    shard_id = F.pmod(F.xxhash64("text"), F.lit(_ROUND_ENDS[-1]))
    for start, end in pairwise(_ROUND_ENDS):
        params = _train(
            texts.filter(shard_id.between(start, end - 1)),
            params,
            lexicon_bc,
            frequencies,
        )
    return LanguageModel(params, lexicon, word_counts, token_counts, type_counts)


def score_texts(
    docs: DataFrame, model: LanguageModel, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Score each ``text``, returning the ``carry`` columns, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    ``score`` is the log10 probability of the whole text under the model, and ``base_score`` is the smoothed unigram
    baseline. ``n_known`` counts the tokens seen in training. Null or empty text is scored as just the end token.
    Each row is scored independently, regardless of its ID. An output column replaces a passthrough column with
    the same name, and empty input gives an empty result.
    """
    end_count = model.tokens[model.lexicon.end]
    # A single-token symbol gets one pseudocount. A class gets one per word type, plus one for out-of-vocabulary words.
    pseudocounts = np.ones(len(model.tokens))
    class_slice = slice(model.lexicon.own_symbols, model.lexicon.end)
    pseudocounts[class_slice] += model.types[class_slice]
    log_totals = np.log10(model.tokens + SMOOTHING * pseudocounts)
    model_bc = docs.sparkSession.sparkContext.broadcast(
        (model.lexicon, Scorer(model.parameters))
    )

    def score_batch(batch):
        lexicon, scorer = model_bc.value
        words = _words(batch)
        ranks, symbols = lexicon.look_up(words)
        contexts, targets, bounds = lexicon.examples(symbols, words.bounds)
        symbol_scores = (
            scorer.log_probabilities(contexts, targets) / np.log(10)
            - log_totals[targets]
        )
        rare_words = words.take(np.flatnonzero(ranks == HashTable.ABSENT))
        log_counts = np.log10(
            lexicon.counts[ranks[ranks != HashTable.ABSENT]] + SMOOTHING
        )
        return {
            "n_tokens": words.counts + 1,
            "n_known": words.counts - rare_words.counts + (end_count > 0),
            "log_counts": segment_sums(
                log_counts, words.bounds - rare_words.bounds, np.float64
            )
            + np.log10(end_count + SMOOTHING),
            "log_symbols": segment_sums(symbol_scores, bounds, np.float64),
            "others": pa.ListArray.from_arrays(
                rare_words.bounds, rare_words.strings().cast(pa.string())
            ),
        }

    schema = "n_tokens long, n_known long, log_counts double, log_symbols double, others array<string>"
    partial_scores = annotate_rows(
        docs.select(carried(carry), "text"), score_batch, schema
    )
    partial_scores, _ = materialize_and_count(
        partial_scores.withColumn("row", F.monotonically_increasing_id())
    )
    joined = partial_scores.select("row", F.explode("others").alias("text")).join(
        model.word_counts, "text", "left"
    )
    log_count = F.log10(F.coalesce("count", F.lit(0)) + SMOOTHING)
    rare_stats = joined.groupBy("row").agg(
        F.count("count").alias("rest_known"), F.sum(log_count).alias("rest_log_counts")
    )
    log_counts = F.expr("log_counts + coalesce(rest_log_counts, 0)")
    log_total = float(
        np.log10(model.tokens.sum() + SMOOTHING * (model.types.sum() + 1))
    )
    return unpack_passthrough_columns(
        partial_scores.join(rare_stats, "row", "left").select(
            "carried",
            "n_tokens",
            F.expr("n_known + coalesce(rest_known, 0) AS n_known"),
            (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
            (log_counts + F.col("log_symbols")).alias("score"),
        )
    )


def _words(batch: pa.RecordBatch) -> spans.Spans:
    return spans.words(pc.ascii_lower(batch["text"]))


def _count_words(texts: DataFrame) -> DataFrame:
    """Return ``text, count`` for every word, with the end token represented by the empty string."""

    def iter_tokens(batches) -> Iterator[pa.Array]:
        for batch in batches:
            yield _words(batch).strings()
            yield pa.repeat(pa.scalar("", pa.large_string()), len(batch))

    def count_tokens(batches):
        return (
            {"text": chunk["values"], "count": chunk["counts"]}
            for chunk in spans.iter_value_counts(iter_tokens(batches))
        )

    return (
        map_partitions(texts, count_tokens, "text string, count long")
        .groupBy("text")
        .agg(F.sum("count").alias("count"))
    )


def _build_lexicon(
    word_counts: DataFrame, size: int, own_symbols: int, classes: int
) -> Lexicon:
    """Build a lexicon from the top ``own_symbols`` words and all words above a count cutoff chosen to fit ``size``."""
    words = word_counts.filter("text <> ''")
    # The histogram is safe to collect: there are at most sqrt(2 * total tokens) distinct counts.
    histogram = (
        words.groupBy(F.col("count").alias("value"))
        .count()
        .toArrow()
        .sort_by([("value", "descending")])
    )
    cutoff = (
        histogram["value"]
        .to_numpy()[np.cumsum(histogram["count"].to_numpy()) > size]
        .max(initial=0)
    )
    top_words = words.orderBy(F.desc("count"), "text").limit(own_symbols)
    vocab = words.filter(F.col("count") > int(cutoff)).union(
        top_words.filter(F.col("count") <= int(cutoff))
    )

    def hash_words(batch):
        return {
            "hash": spans.full_text_spans(batch["text"]).hashes().view(np.int64),
            "count": batch["count"],
        }

    vocab = map_batches(vocab, hash_words, "hash long, count long").toArrow()
    vocab = vocab.sort_by([("count", "descending"), ("hash", "ascending")])
    ranks = HashTable.of(
        vocab["hash"].to_numpy().view(np.uint64), np.arange(len(vocab))
    )
    return Lexicon(
        ranks, vocab["count"].to_numpy(), min(own_symbols, len(vocab)), classes
    )


def _count_symbols(word_counts: DataFrame, lexicon_bc: Broadcast) -> np.ndarray:
    """Return a two-row array of total and distinct training token counts per symbol."""

    def count_partition(batches):
        lexicon = lexicon_bc.value
        totals = np.zeros((2, lexicon.end + 1), np.int64)
        for batch in batches:
            words = spans.words(batch["text"])
            symbols = np.full(len(batch), lexicon.end)
            symbols[owners(words.bounds)] = lexicon.look_up(words)[1]
            np.add.at(totals[0], symbols, batch["count"].to_numpy())
            np.add.at(totals[1], symbols, 1)
        return totals

    return tree_aggregate(word_counts, count_partition, np.add)


def _train(
    texts: DataFrame,
    initial_params: Parameters,
    lexicon_bc: Broadcast,
    frequencies: np.ndarray,
) -> Parameters:
    """Train a model replica on each partition, then average the parameters weighted by token count."""

    def train_partition(batches):
        lexicon = lexicon_bc.value
        task = TaskContext.get()
        trainer, num_tokens = (
            Trainer(
                initial_params, frequencies, seed=task.partitionId() if task else 0
            ),
            0,
        )
        for batch in batches:
            words = _words(batch)
            contexts, targets, _ = lexicon.examples(
                lexicon.look_up(words)[1], words.bounds
            )
            # Minibatches grow as training progresses, and each one is strided across the whole batch.
            num_steps = -(
                -len(targets)
                // min(max(num_tokens // 128, _SMALLEST_STEP), _LARGEST_STEP)
            )
            for step in range(num_steps):
                trainer.step(contexts[:, step::num_steps], targets[step::num_steps])
            num_tokens += len(targets)
        return [
            num_tokens,
            *(num_tokens * array.astype(np.float64) for array in trainer.parameters),
        ]

    num_tokens, *weighted = tree_aggregate(
        texts, train_partition, lambda left, right: list(map(np.add, left, right))
    )
    return (
        Parameters(*((array / num_tokens).astype(np.float32) for array in weighted))
        if num_tokens
        else initial_params
    )
