"""Impute missing weather labels from the readings.

The model is a decision table (Kohavi, "The power of decision tables", 1995). Readings are bucketed, and each
combination of buckets predicts its most frequent label. If a combination has too few reports, the model backs
off by dropping the least informative readings one at a time. Training is a single counting pass for any number
of labels, and the table size depends only on the buckets.
"""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadledger.functions.aggregates import sum_columns
from roadledger.functions.numbers import bucket_index
from roadledger.models.features import (
    FIRST_HELD_OUT_YEAR,
    EvaluationResult,
    evaluate_predictions,
)
from roadledger.session import create_small_dataframe

# Bucket boundaries for each reading, with the most informative reading first.
BUCKET_EDGES = {
    "humidity_pct": (45, 52, 58, 66, 80, 92),
    "visibility_mi": (2.5, 8.5, 10),
    "precipitation_in": (0.005, 0.25),
    "wind_speed_mph": (6, 20, 30),
    "temperature_f": (35,),
}
MIN_REPORTS_PER_RULE = 30


def _bucket_key() -> Column:
    """Build a key with one bucket digit per reading, using 0 for missing readings."""
    return F.concat_ws(
        "",
        *[
            F.zeroifnull(bucket_index(name, edges))
            for name, edges in BUCKET_EDGES.items()
        ],
    )


def train_weather_labels(
    labelled_df: DataFrame, as_of_year: int
) -> dict[str, str | None]:
    """Build the decision table that maps every combination of buckets to a label.

    Report weights decay with a one-year half-life, so a renamed label is superseded by its new name.
    """
    votes_df = labelled_df.groupBy(
        _bucket_key().alias("combination"), "weather_condition"
    ).agg(
        F.expr("count(*) AS reports"),
        F.expr(f"sum(power(0.5d, {as_of_year} - year)) AS votes"),
    )
    rules_df = (
        votes_df.withColumn(
            "readings", F.expr(f"explode(sequence(0, {len(BUCKET_EDGES)}))")
        )
        .groupBy(F.expr("left(combination, readings) AS rule"), "weather_condition")
        .agg(*sum_columns("reports", "votes"))
        .groupBy("rule")
        .agg(
            *sum_columns("reports"),
            F.expr("min(struct(-votes, weather_condition)).weather_condition AS label"),
        )
        .filter(f"reports >= {MIN_REPORTS_PER_RULE} OR rule = ''")
    )
    label_by_prefix = {"": None} | {row.rule: row.label for row in rules_df.collect()}
    decision_table = {}
    for digits in product(*[range(len(edges) + 2) for edges in BUCKET_EDGES.values()]):
        prefix = combination = "".join(map(str, digits))
        while prefix not in label_by_prefix:
            prefix = prefix[:-1]
        decision_table[combination] = label_by_prefix[prefix]
    return decision_table


def predict_weather_labels(
    decision_table: dict[str, str | None], reports: DataFrame
) -> DataFrame:
    """Add ``predicted_condition`` via a broadcast join to the decision table, which has one row per combination."""
    rules_df = create_small_dataframe(
        reports.sparkSession,
        list(decision_table.items()),
        "combination string, predicted_condition string",
    )
    bucketed_df = reports.withColumn("combination", _bucket_key())
    return bucketed_df.join(F.broadcast(rules_df), "combination", "left").drop(
        "combination"
    )


def evaluate_weather_imputation(
    reports: DataFrame, holdout_start_year: int = FIRST_HELD_OUT_YEAR
) -> EvaluationResult:
    """Train on labelled reports from pre-holdout years and predict the label of all other reports.

    ``row_kind`` is 'holdout' where the true label is known and 'missing' where it is null or empty.
    """
    has_label = "(weather_condition <> '') IS TRUE"
    is_training = f"{has_label} AND year < {holdout_start_year}"
    decision_table = train_weather_labels(
        reports.filter(is_training), holdout_start_year
    )
    scored_df = predict_weather_labels(
        decision_table, reports.filter(f"NOT ({is_training})")
    ).selectExpr(
        "id",
        f"CASE WHEN {has_label} THEN 'holdout' ELSE 'missing' END AS row_kind",
        "weather_condition",
        "predicted_condition",
    )
    accuracy = F.expr(
        f"avg(CASE WHEN {has_label} THEN int(predicted_condition = weather_condition) END)"
    )
    return evaluate_predictions("weather fill", scored_df, accuracy=accuracy)
