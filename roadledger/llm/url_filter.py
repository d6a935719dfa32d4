"""URL classification using static allow/block rules, falling back to association rules mined from labelled URLs.

Uses only DataFrame operations and Spark's built-in FP-growth; no Python runs on the executors.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadledger.llm.frames import (
    carried,
    lower_ascii,
    materialize_and_count,
    unpack_passthrough_columns,
)
from roadledger.scratch import prepare_lookup_table

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_WORD_PATTERN = r"\p{L}+"
_RULE_SCHEMA = (
    "tokens array<string>, support long, confidence double, index_token string"
)


class StaticRule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, matching paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    return F.coalesce(
        lower_ascii(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)), F.lit("")
    )


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``; empty if there is no ``://``."""
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2), F.lit(""))


def url_tokens(url: Column | str) -> Column:
    """Return the sorted, distinct host and path tokens, such as ``host:news`` and ``path:sport``."""

    def tokenize(part: Column, prefix: str) -> Column:
        return F.transform(
            F.regexp_extract_all(part, F.lit(_WORD_PATTERN), 0),
            lambda word: F.concat(F.lit(prefix), word),
        )

    return F.sort_array(
        F.array_union(
            tokenize(url_host(url), "host:"),
            tokenize(lower_ascii(url_path(url)), "path:"),
        )
    )


def mine_block_rules(
    labelled_urls: DataFrame,
    min_support: float = 0.001,
    min_count: int = 5,
    min_confidence: float = 0.9,
    longest_rule: int = 8,
) -> DataFrame:
    """Mine association rules over URL tokens that predict ``blocked``, from a DataFrame of ``url, blocked``.

    Each rule has ``tokens``, ``support`` (the number of blocked URLs containing all of them), ``confidence`` (the
    fraction of matching URLs that are blocked) and ``index_token`` (its rarest token, used as the join key). Support
    must reach both ``min_count`` and the ``min_support`` fraction of labelled rows. Returns every qualifying rule
    of up to ``longest_rule`` tokens, except those made redundant by a more general rule.

    FP-growth has no maximum itemset size, and its output doubles with every token in a URL. URLs with more than
    ``longest_rule`` frequent tokens are therefore mined level-wise instead, without losing any rules. Rows with a
    null are ignored and duplicate rows all count. The result is empty if no rows are blocked.
    """
    valid_urls = labelled_urls.filter("url IS NOT NULL AND blocked IS NOT NULL")
    examples = valid_urls.groupBy(url_tokens("url").alias("url_tokens"))
    examples, _ = materialize_and_count(
        examples.agg(F.count("*").alias("urls"), F.count_if("blocked").alias("blocked"))
    )
    url_count, blocked_count = examples.agg(F.sum("urls"), F.sum("blocked")).first()
    min_support_count = max(min_count, math.ceil(min_support * (url_count or 0)), 1)
    if (blocked_count or 0) < min_support_count:
        return labelled_urls.sparkSession.range(0).select(
            F.inline(F.lit(None).cast(f"array<struct<{_RULE_SCHEMA}>>"))
        )

    def aggregate_frequent(matches: DataFrame, *keys: str) -> DataFrame:
        counts = matches.groupBy(*keys).agg(
            F.sum("blocked").alias("support"), F.sum("urls").alias("urls")
        )
        return counts.filter(F.col("support") >= min_support_count).withColumn(
            "confidence", F.expr("support / urls")
        )

    postings = examples.withColumn("token", F.explode("url_tokens"))
    frequent_tokens = prepare_lookup_table(aggregate_frequent(postings, "token"))

    def score_itemsets(itemsets: DataFrame) -> DataFrame:
        exploded = itemsets.select("tokens", F.explode("tokens").alias("token")).join(
            frequent_tokens, "token"
        )
        indexed = exploded.groupBy("tokens").agg(
            F.expr("min((urls, token)).token AS index_token")
        )
        return aggregate_frequent(
            _match_rules(examples, indexed), "tokens", "index_token"
        )

    low_confidence_items = F.collect_list(
        F.when(F.col("confidence") < min_confidence, F.col("token"))
    ).alias("unsure_items")
    baskets = (
        postings.filter("blocked > 0")
        .join(frequent_tokens, "token")
        .groupBy("url_tokens", "blocked")
    )
    baskets, _ = materialize_and_count(
        baskets.agg(F.collect_list("token").alias("items"), low_confidence_items).drop(
            "url_tokens"
        )
    )
    is_short = F.size("items") <= longest_rule
    fp_growth_itemsets = score_itemsets(
        _mine_frequent_itemsets(baskets.filter(is_short), min_support_count)
    )
    levelwise_itemsets = _mine_itemsets_levelwise(
        baskets.filter(~is_short), score_itemsets, min_confidence, longest_rule
    )
    scored = reduce(DataFrame.unionByName, levelwise_itemsets, fp_growth_itemsets)
    rules, _ = materialize_and_count(
        scored.filter(F.col("confidence") >= min_confidence).distinct()
    )
    redundant_rules = _match_rules(
        rules.selectExpr("tokens AS url_tokens"), rules
    ).filter("tokens <> url_tokens")
    minimal_rules = rules.join(
        redundant_rules.selectExpr("url_tokens AS tokens"), "tokens", "left_anti"
    )
    return minimal_rules.select("tokens", "support", "confidence", "index_token")


def _mine_frequent_itemsets(baskets: DataFrame, min_support_count: int) -> DataFrame:
    """Run FP-growth to find the ``tokens`` itemsets that occur in at least ``min_support_count`` blocked URLs."""
    # Replicate baskets in two steps to avoid building an array as long as the largest count.
    chunks = baskets.selectExpr("items", "explode(sequence(blocked, 1, -1000)) AS left")
    baskets, count = materialize_and_count(
        chunks.selectExpr(
            "explode(array_repeat(items, int(least(left, 1000)))) AS items"
        )
    )
    if count < min_support_count:
        return baskets.limit(0).toDF("tokens")
    model = FPGrowth(minSupport=(min_support_count - 0.5) / count).fit(baskets)
    return model.freqItemsets.select(F.sort_array("items").alias("tokens"))


def _mine_itemsets_levelwise(
    baskets: DataFrame,
    score_itemsets: Callable[[DataFrame], DataFrame],
    min_confidence: float,
    longest_rule: int,
) -> Iterator[DataFrame]:
    """Yield the scored itemsets that can be part of a minimal rule, one size at a time (Apriori-style).

    An itemset is kept only if every subset with one token removed is frequent, is below ``min_confidence`` and
    matches more URLs.
    """
    distinct_tokens = baskets.select(F.explode("items").alias("token")).distinct()
    candidates = distinct_tokens.selectExpr(
        "array(token) AS tokens", "bigint(NULL) AS fewest_urls"
    )
    for size in range(1, longest_rule + 1):
        candidates, count = materialize_and_count(candidates)
        if not count:
            return
        scored = score_itemsets(candidates).join(candidates, "tokens")
        scored, _ = materialize_and_count(
            scored.filter("urls IS DISTINCT FROM fewest_urls").drop("fewest_urls")
        )
        yield scored

        low_confidence_itemsets = scored.filter(F.col("confidence") < min_confidence)
        matches = _match_rules(
            baskets.selectExpr("unsure_items AS url_tokens").distinct(),
            low_confidence_itemsets,
        )
        extensions = matches.selectExpr(
            "tokens", "urls", "explode(array_except(url_tokens, tokens)) AS added"
        ).distinct()
        supersets = extensions.groupBy(
            F.sort_array(F.array_append("tokens", F.col("added"))).alias("tokens")
        )
        supersets = supersets.agg(
            F.count("*").alias("parents"), F.min("urls").alias("fewest_urls")
        )
        candidates = supersets.filter(F.col("parents") == size + 1).drop("parents")


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every rule that its ``url_tokens`` satisfy, using an inverted index on the rules."""
    probes = urls.withColumn("index_token", F.explode("url_tokens"))
    return probes.join(prepare_lookup_table(rules), "index_token").filter(
        "size(array_except(tokens, url_tokens)) = 0"
    )


def classify_urls(
    pages: DataFrame,
    mined_rules: DataFrame,
    static_rules: Sequence[StaticRule] = (),
    carry: Sequence[str] = ("page_id",),
) -> DataFrame:
    """Classify each ``url``, returning the ``carry`` columns and ``host, path, rule, verdict, mined_rule, confidence``.

    ``rule`` is the longest matching static rule, with ties broken by list order, and determines the verdict.
    If none matches, the verdict is ``block`` when a mined rule matches and ``allow`` otherwise. ``mined_rule`` is
    the highest-confidence match; ties go to higher support, then to the tokens that sort last.

    A URL that is null or has no ``://`` has an empty host and path and is allowed. Ids may be null or duplicated.
    An output column replaces a passthrough column of the same name, and empty input returns an empty result.
    """
    urls = pages.select(
        carried(carry),
        url_host("url").alias("host"),
        url_path("url").alias("path"),
        url_tokens("url").alias("url_tokens"),
    )
    matches = _match_rules(urls.select("url_tokens").distinct(), mined_rules)
    best_matches = matches.groupBy("url_tokens").agg(
        F.max(F.struct("confidence", "support", "tokens")).alias("best")
    )
    with_rules = urls.join(
        prepare_lookup_table(best_matches), "url_tokens", "left"
    ).withColumn("listed", _match_longest_static_rule(static_rules))
    return unpack_passthrough_columns(
        with_rules.selectExpr(
            "carried",
            "host",
            "path",
            "listed.rule",
            "coalesce(listed.verdict, if(best IS NULL, 'allow', 'block')) AS verdict",
            "array_join(best.tokens, ' ') AS mined_rule",
            "best.confidence",
        )
    )


def _match_longest_static_rule(static_rules: Sequence[StaticRule]) -> Column:
    dotted_host = F.concat(F.lit("."), "host")
    match_exprs = [
        F.when(
            dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(static_rules, key=lambda rule: -len(rule.name))
    ]
    return F.coalesce(
        *match_exprs, F.lit(None).cast("struct<rule: string, verdict: string>")
    )
