"""Extract a web page's main text as its maximum-scoring token subsequence (Pasternack and Roth, WWW 2009).

Words score positive and tags negative, based on how often their features occur in the main text of labelled pages.
A word's reward is the surprisal of it being outside the main text; a tag's penalty is the surprisal of it being
inside. Paragraph tags and menu words thus get weights near zero, while menu tags and paragraph words dominate.
"""

import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby
from math import log

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadledger.llm.frames import bounded_sample, materialize_and_count
from roadledger.llm.html_tokens import FURNITURE, LINK, PLAIN, Element, Token, tokenize
from roadledger.llm.tasks import annotate_texts, tree_aggregate

_FEATURE_SLOTS = 1 << 16
# Prior probability that a word or tag in each zone is main text.
_PRIOR_SHARES = {PLAIN: 0.8, LINK: 0.3, FURNITURE: 0.1}
_PRIOR_TOKENS = 20
# Clip probabilities this far from 0 and 1, so that no single tag can outweigh a paragraph.
_MIN_SHARE = 0.02


@dataclass(frozen=True, eq=False)
class TokenWeights:
    """Token counts outside and inside the main text for each hashed feature."""

    counts: np.ndarray

    def weight(self, tag: str, element: Element) -> float:
        """Return the weight of a tag, or of one word if ``tag`` is empty. Rare features back off to more general ones."""
        probability = _PRIOR_SHARES[element.zone]
        for feature_index in _hash_features(tag, element):
            n_outside, n_inside = self.counts[feature_index].tolist()
            probability = (n_inside + _PRIOR_TOKENS * probability) / (
                n_outside + n_inside + _PRIOR_TOKENS
            )
        probability = min(max(probability, _MIN_SHARE), 1 - _MIN_SHARE)
        return log(probability) if tag else -log(1 - probability)


def _hash_features(tag: str, element: Element) -> list[int]:
    base_feature = f"{tag} {element.zone}"
    return [
        zlib.crc32(name.encode()) % _FEATURE_SLOTS
        for name in (base_feature, f"{base_feature} {element.role}")
    ]


def label_by_markup(pages: DataFrame, max_pages: int = 2000) -> DataFrame:
    """Return ``html, main_text`` for up to ``max_pages`` pages, labelled by their ``article`` or ``main`` elements."""

    def extract_marked_text(html_batch):
        marked_tokens = (
            (token for token in tokenize(html) if token.element.marked)
            for html in html_batch.to_pylist()
        )
        return {
            "main_text": ["\n".join(_iter_lines(tokens)) for tokens in marked_tokens]
        }

    candidates = pages.select("html").filter(
        F.col("html").rlike(r"(?i)<(article|main)[\s>]")
    )
    sample, _ = materialize_and_count(
        bounded_sample(candidates, max_pages, "html").distinct()
    )
    return annotate_texts(
        sample, extract_marked_text, "main_text string", ["html"], text="html"
    )


def learn_weights(labelled_pages: DataFrame) -> TokenWeights:
    """Fit token weights from ``html, main_text`` rows, where ``main_text`` has one line per block.

    Pages with a null in either column, or with no block in the main text, are skipped. If no pages remain, the
    prior weights apply.
    """

    def count_features(batches):
        counts = np.zeros((_FEATURE_SLOTS, 2), np.int64)
        for batch in batches:
            for html, main_text in zip(
                batch["text"].to_pylist(), batch["main_text"].to_pylist()
            ):
                for token, is_main in _label_tokens(
                    list(tokenize(html)), set(main_text.split("\n")) - {""}
                ):
                    counts[
                        _hash_features(token.tag, token.element), int(is_main)
                    ] += _token_size(token)
        return counts

    return TokenWeights(
        tree_aggregate(
            labelled_pages.selectExpr("html AS text", "main_text").dropna(),
            count_features,
            np.add,
        )
    )


def _label_tokens(
    tokens: list[Token], main_lines: set[str]
) -> Iterator[tuple[Token, bool]]:
    """Yield ``(token, is_main)``: true for text in blocks matching ``main_lines`` and tags in the range they span."""
    blocks = groupby(tokens, lambda token: token.block)
    main_blocks = {
        block
        for block, block_tokens in blocks
        if main_lines.intersection(_iter_lines(block_tokens))
    }
    region = range(min(main_blocks), max(main_blocks) + 1) if main_blocks else ()
    for token in tokens if main_blocks else ():
        yield token, (
            token.block in region
            if token.tag
            else token.block in main_blocks and token.element.zone != FURNITURE
        )


def extract_main_text(
    pages: DataFrame, weights: TokenWeights, carry: Sequence[str] = ("page_id", "url")
) -> DataFrame:
    """Return each row's ``carry`` columns and the main ``text`` extracted from its full ``html``.

    The text comes from the highest-scoring region (the first on ties), excluding any ads, forms and other
    boilerplate within it. Character references are decoded, whitespace within a block is collapsed to one space,
    and blocks are joined with newlines.

    The text is empty if the page is null or has no main text. Malformed HTML is parsed best-effort. IDs may be null
    or duplicated. ``text`` replaces a ``carry`` column of the same name, and empty input gives an empty result.
    """
    broadcast_weights = pages.sparkSession.sparkContext.broadcast(weights)

    def extract_batch(html_batch):
        get_weight = lru_cache(maxsize=None)(broadcast_weights.value.weight)
        texts = []
        for html in html_batch.to_pylist():
            tokens = list(tokenize(html))
            start, end = find_max_subarray(
                [
                    get_weight(token.tag, token.element) * _token_size(token)
                    for token in tokens
                ]
            )
            texts.append("\n".join(_iter_lines(tokens[start:end])))
        return {"text": texts}

    return annotate_texts(pages, extract_batch, "text string", carry, text="html")


def find_max_subarray(scores: Iterable[float]) -> tuple[int, int]:
    """Return the bounds of the first maximum-sum subarray (Kadane's algorithm); empty if no score is positive."""
    best_sum = 0.0
    best_range = (0, 0)
    current_sum = 0.0
    start = 0
    for end, score in enumerate(scores, 1):
        current_sum += score
        if current_sum <= 0:
            current_sum, start = 0.0, end
        elif current_sum > best_sum:
            best_sum, best_range = current_sum, (start, end)
    return best_range


def _token_size(token: Token) -> int:
    return 1 if token.tag else len(token.text.split())


def _iter_lines(tokens: Iterable[Token]) -> Iterator[str]:
    content_tokens = (
        token for token in tokens if token.text and token.element.zone != FURNITURE
    )
    for _, block_tokens in groupby(content_tokens, lambda token: token.block):
        if line := " ".join("".join(token.text for token in block_tokens).split()):
            yield line
