"""Detect anomalous reports whose values are each plausible but rarely co-occur, such as snow in summer heat."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadledger.functions.numbers import bucket_index
from roadledger.functions.quoting import quoted
from roadledger.scratch import checkpoint_df, prepare_lookup_table

BUCKET_EDGES = {
    "temperature_f": (20, 32, 40, 50, 60, 70, 80, 90),
    "humidity_pct": (30, 50, 70, 90),
    "visibility_mi": (1, 3, 9),
    "wind_speed_mph": (10, 25),
    "precipitation_in": (0.005, 0.1),
}
# Column pairs whose values should be consistent. The second column of each pair has low cardinality once encoded.
RELATED_COLUMNS = (
    ("weather_condition", "temperature_f"),
    ("weather_condition", "humidity_pct"),
    ("weather_condition", "visibility_mi"),
    ("weather_condition", "wind_speed_mph"),
    ("weather_condition", "precipitation_in"),
    ("weather_condition", "month"),
    ("month", "temperature_f"),
    ("humidity_pct", "precipitation_in"),
    ("sunrise_sunset", "hour"),
)
COMPARED_COLUMNS = tuple(
    dict.fromkeys(column for pair in RELATED_COLUMNS for column in pair)
)


def _encode_level(column: str) -> Column:
    """Encode a column as a bigint: a bucket index for readings, otherwise a hash. Null if missing or empty."""
    if column in BUCKET_EDGES:
        return bucket_index(column, BUCKET_EDGES[column]).cast("bigint")
    return F.expr(f"CASE WHEN string({column}) <> '' THEN xxhash64({column}) END")


def _compute_pair_scores(encoded_df: DataFrame) -> DataFrame:
    """Return ``pair, a, b, surprise`` for levels that co-occur less often than expected under independence."""
    stack_args = ", ".join(
        f"{index}, _{a}, _{b}" for index, (a, b) in enumerate(RELATED_COLUMNS)
    )
    counts_df = (
        encoded_df.selectExpr(
            f"stack({len(RELATED_COLUMNS)}, {stack_args}) AS (pair, a, b)"
        )
        .filter("a IS NOT NULL AND b IS NOT NULL")
        .groupBy("pair", "a", "b")
        .count()
    )

    def sum_counts_by(*keys: str) -> Column:
        return F.sum("count").over(Window.partitionBy("pair", *keys))

    expected = sum_counts_by("a") / sum_counts_by() * sum_counts_by("b")
    log_ratio = F.log((expected + 1) / (F.col("count") + 1))
    return counts_df.select("pair", "a", "b", log_ratio.alias("surprise")).filter(
        "surprise > 0"
    )


def _with_pair_scores(encoded_df: DataFrame) -> DataFrame:
    """Add ``_score_<pair>`` columns. Pairs with the same first column share one join, regardless of its cardinality."""
    pair_scores_df = checkpoint_df(_compute_pair_scores(encoded_df))
    for key_column in dict(RELATED_COLUMNS):
        paired_columns = {
            pair: b for pair, (a, b) in enumerate(RELATED_COLUMNS) if a == key_column
        }
        score_maps = [
            F.expr(
                f"map_from_entries(collect_list((b, surprise)) FILTER (WHERE pair = {pair})) AS _score_{pair}"
            )
            for pair in paired_columns
        ]
        lookup_df = (
            pair_scores_df.filter(F.col("pair").isin(*paired_columns))
            .groupBy(F.col("a").alias(f"_{key_column}"))
            .agg(*score_maps)
        )
        scores = {
            f"_score_{pair}": F.expr(f"_score_{pair}[_{b}]")
            for pair, b in paired_columns.items()
        }
        encoded_df = encoded_df.join(
            prepare_lookup_table(lookup_df), f"_{key_column}", "left"
        ).withColumns(scores)
    return encoded_df


def score_anomalies(reports: DataFrame) -> DataFrame:
    """Add an anomaly ``score`` to each clean report, and a ``reason`` naming its highest-scoring column pair.

    A pair of values scores ``log((expected + 1) / (observed + 1))``, where the expected count assumes
    independence and add-one smoothing stabilizes small counts. A score of 0 is normal, and 3 is twenty
    times rarer than expected. A value that is rare on its own has a low expected count, so it scores
    low. Missing values are never treated as anomalous.
    """
    encoded_df = reports.withColumns(
        {f"_{column}": _encode_level(column) for column in COMPARED_COLUMNS}
    )
    score_columns = [f"_score_{pair}" for pair in range(len(RELATED_COLUMNS))]
    reason_cases = [
        f"WHEN {score} THEN '{a} with {b}'"
        for score, (a, b) in zip(score_columns, RELATED_COLUMNS)
    ]
    scored_df = _with_pair_scores(encoded_df).withColumn(
        "score", F.greatest(F.lit(0.0), *score_columns)
    )
    return scored_df.selectExpr(
        *map(quoted, reports.columns),
        "score",
        f"CASE score {' '.join(reason_cases)} END AS reason",
    )
