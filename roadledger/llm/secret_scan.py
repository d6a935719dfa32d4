"""Finding credentials in texts, and telling live ones from examples by who owns them across the corpus.

A value that turns up under many owners is an example that everyone copies. One that looks random and stays with
its owner is probably live. Only hashes of the values are shuffled or stored, and no Python runs on the executors.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadledger.functions.quoting import literal, quoted
from roadledger.llm.frames import (
    carried,
    materialize_and_count,
    text_key,
    unpack_passthrough_columns,
    join_on_text_key,
)
from roadledger.scratch import prepare_lookup_table


class Detector(NamedTuple):
    """The value of a match is the ``group`` that ends it, and must have ``least_length`` characters.

    A ``base`` detector's values are always reported. The others' are reported only if they are judged live.
    """

    kind: str
    pattern: str
    least_length: int
    base: bool
    group: int = 0


_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# How the tokens of widely used services, and JSON web tokens, begin.
_PROVIDER_PREFIXES = (
    "gh[opsru]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_|sk-|AIza|npm_|eyJ"
)

DETECTORS = (
    Detector("assign", _ASSIGNMENT_PATTERN, 6, base=True, group=2),
    Detector("access", "AKIA[A-Z0-9]{16,}", 20, base=True),
    Detector("hex", "[0-9a-f]{24,}", 24, base=True),
    Detector(
        "provider",
        rf"(?<![\w-])(?:{_PROVIDER_PREFIXES})[\w-]{{20,}}(?:\.[\w-]{{10,}}){{0,2}}",
        20,
        base=False,
    ),
    Detector("random", "[A-Za-z0-9+/]{32,}={0,2}", 32, base=False),
)
# Every detector needs one of these, and looking for them is much cheaper.
_PREFILTER_PATTERN = r"[:=]|[\w+/-]{20}"
_PLACEHOLDER_PATTERN = (
    "(?i)example|sample|dummy|changeme|placeholder|your|xxxx|12345678"
)


@dataclass(frozen=True)
class OwnershipConfig:
    """The columns that say where a text comes from, and the spread from which a value counts as an example.

    That takes ``example_owners`` distinct owners and ``example_repositories`` distinct repositories. A null owner
    or repository counts as one more, the same for all.
    """

    owner: str = "source"
    repository: str = "doc_id"
    example_owners: int = 3
    example_repositories: int = 5


def scan_secrets(
    docs: DataFrame,
    ownership: OwnershipConfig = OwnershipConfig(),
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """For every row, the ``carry`` columns and the array ``secrets`` of its whole ``text``.

    A secret has the ``start`` and ``end`` of its whole match in code points, its ``kind``, whether that is a ``base``
    kind, the numbers of ``owners`` and ``repositories`` that hold its value, and a ``status``: ``example`` if it is
    widely copied, else ``live`` if it looks random, else ``weak``. The value begins at ``value_start``, which in an
    assignment lies behind the name. Secrets are ordered by start, then as ``DETECTORS`` lists their kinds. Different
    kinds may overlap.

    A null or empty text has none. Ids may be null or repeated, and a repeated row adds no owner or repository.
    ``secrets`` replaces a carried column of that name, and an empty table gives an empty result.
    """
    secret = F.struct(
        "start",
        "rank",
        "end",
        "kind",
        "base",
        "status",
        "owners",
        "repositories",
        "value_start",
    )
    ordered = F.transform(
        F.sort_array(F.collect_list(secret)), lambda found: found.dropFields("rank")
    )
    found = _find_secrets(docs, ownership).groupBy("key").agg(ordered.alias("secrets"))
    scanned = docs.select(carried(carry), text_key().alias("key")).join(
        prepare_lookup_table(found), "key", "left"
    )
    return unpack_passthrough_columns(
        scanned.selectExpr("carried", "coalesce(secrets, array()) AS secrets")
    )


def redact_secrets(
    docs: DataFrame,
    ownership: OwnershipConfig = OwnershipConfig(),
    mask: str = "<SECRET>",
    length_column: str | None = None,
) -> DataFrame:
    """All rows and columns, with ``mask`` for the value of every secret that ``scan_secrets`` reports in ``text``.

    Overlapping values share one mask, and a masked text's new length goes to ``length_column`` if there is one.
    Other rows, those with null texts included, are unchanged.
    """
    earlier = (
        Window.partitionBy("key")
        .orderBy("start", "rank")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    values = _find_secrets(docs, ownership).selectExpr(
        "key", "rank", "value_start AS start", "end"
    )
    secrets = values.withColumn(
        "covered", F.coalesce(F.max("end").over(earlier), F.lit(0))
    )
    kept = secrets.groupBy("key").agg(
        F.expr(
            "sort_array(collect_list((covered, start)) FILTER (WHERE start >= covered)) AS gaps"
        ),
        F.max("end").alias("tail"),
    )
    text = _mask_secrets(mask)
    masked = join_on_text_key(docs, kept).select(
        "doc", F.when(F.col("gaps").isNotNull(), text).alias("masked")
    )
    doc = F.col("doc").withField("text", F.col("masked"))
    if length_column in docs.columns:
        doc = doc.withField(
            quoted(length_column),
            F.length("masked").cast(docs.schema[length_column].dataType),
        )
    return masked.select(
        F.when(F.col("masked").isNotNull(), doc).otherwise(F.col("doc")).alias("doc")
    ).select("doc.*")


def _mask_secrets(mask: str) -> Column:
    """The ``gaps`` between the secrets of ``doc.text``, and its ``tail``, with a mask between each two."""
    # Reading from an array of characters takes linear time, whereas each substring would scan from the start.
    characters = "transform(array_repeat(0, int(gap.start - gap.covered)), (_, i) -> chars[int(gap.covered + i)])"
    gaps = "array_append(gaps, named_struct('covered', tail, 'start', bigint(size(chars))))"
    joined = f"array_join(transform({gaps}, gap -> array_join({characters}, '')), {literal(mask)})"
    return F.expr(f"transform(array(split(doc.text, '')), chars -> {joined})[0]")


def _find_secrets(docs: DataFrame, ownership: OwnershipConfig) -> DataFrame:
    """A row for each secret of each distinct text ``key``."""
    scanned = docs.filter(F.col("text").rlike(_PREFILTER_PATTERN)).select(
        text_key().alias("key"),
        F.xxhash64(ownership.owner).alias("owner"),
        F.xxhash64(ownership.owner, ownership.repository).alias("repository"),
        F.posexplode(F.array(*map(_extract_matches, DETECTORS))).alias(
            "rank", "matches"
        ),
    )
    scanned, _ = materialize_and_count(scanned.filter("matches IS NOT NULL"))

    holders = scanned.select(
        "owner", "repository", F.explode("matches.value_hash").alias("value_hash")
    ).distinct()
    by_owner = holders.groupBy("value_hash", "owner").count()
    spread = by_owner.groupBy("value_hash").agg(
        F.count("*").alias("owners"), F.sum("count").alias("repositories")
    )

    matches = scanned.dropDuplicates(["key", "rank"]).selectExpr(
        "key", "rank", "posexplode(matches) AS (at, match)"
    )
    end = F.sum("match.advance").over(Window.partitionBy("key", "rank").orderBy("at"))
    detector = F.array(
        *(
            F.struct(F.lit(one.kind).alias("kind"), F.lit(one.base).alias("base"))
            for one in DETECTORS
        )
    )
    values = matches.select(
        "key",
        "rank",
        "match.*",
        end.alias("end"),
        detector[F.col("rank")].alias("detector"),
    )
    is_example = f"owners >= {ownership.example_owners} AND repositories >= {ownership.example_repositories}"
    judged = (
        values.filter("long_enough")
        .join(prepare_lookup_table(spread), "value_hash")
        .select(
            "*",
            "detector.*",
            F.expr("end - length AS start"),
            F.expr("end - value_length AS value_start"),
        )
        .withColumn(
            "status",
            F.expr(
                f"CASE WHEN {is_example} THEN 'example' WHEN random THEN 'live' ELSE 'weak' END"
            ),
        )
        .withColumn(
            "first_rank",
            F.min("rank").over(Window.partitionBy("key", "value_start", "end")),
        )
    )
    return judged.filter("base OR (status = 'live' AND rank = first_rank)")


def _extract_matches(detector: Detector) -> Column:
    """A detector's matches in ``text``, each with its ``advance`` from the end of the one before; null for none.

    SQL has no function for the positions of matches, but splitting by the pattern gives the gaps between them.
    """
    pattern = F.lit(detector.pattern)

    def describe(found: Column) -> Column:
        value = found["value"]
        return F.struct(
            (F.length(found["gap"]) + F.length(found["match"])).alias("advance"),
            F.length(found["match"]).alias("length"),
            F.length(value).alias("value_length"),
            (F.length(value) >= detector.least_length).alias("long_enough"),
            _looks_random(value).alias("random"),
            F.unhex(F.sha2(value, 256)).alias("value_hash"),
        )

    found = F.arrays_zip(
        F.split("text", pattern).alias("gap"),
        F.regexp_extract_all("text", pattern, 0).alias("match"),
        F.regexp_extract_all("text", pattern, detector.group).alias("value"),
    )
    without_last_gap = F.filter(found, lambda one: one["match"].isNotNull())
    return F.when(F.rlike("text", pattern), F.transform(without_last_gap, describe))


def _looks_random(value: Column) -> Column:
    """Letters and digits, ten or more different characters, and no word that marks a placeholder."""
    varied = F.size(F.array_distinct(F.split(value, ""))) >= 10
    return (
        value.rlike("[0-9]")
        & value.rlike("[A-Za-z]")
        & ~value.rlike(_PLACEHOLDER_PATTERN)
        & varied
    )
