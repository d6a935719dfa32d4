"""Fuzzy matching to detect rare spelling variants of city names."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadledger.functions.aggregates import total_accidents
from roadledger.scratch import checkpoint_df, prepare_lookup_table


def find_city_spelling_variants(reports: DataFrame, min_ratio: int = 10) -> DataFrame:
    """Suggest the most frequent same-state city at edit distance 1, if it is at least ``min_ratio`` times as frequent.

    To avoid a self-join, each name is expanded into patterns with one wildcard, which either replaces a character
    or is inserted. Two distinct names are at edit distance 1 if and only if they share a pattern, and only the most
    frequent name per pattern is needed. Each pattern matches at most one name per character of the alphabet.
    """
    city_counts = checkpoint_df(
        reports.filter("city <> ''").groupBy("state", "city").agg(total_accidents())
    )
    # An even `gap` inserts the wildcard after gap / 2 characters; an odd one replaces the next character.
    wildcards = _filter_match_candidates(city_counts, min_ratio).selectExpr(
        "*", "explode(sequence(0, 2 * length(city))) AS gap"
    )
    patterns = wildcards.selectExpr(
        *city_counts.columns,
        "gap div 2 AS gap_at",
        "xxhash64(left(city, int(gap div 2)), substring(city, int((gap + 1) div 2) + 1)) AS pattern",
    )
    most_frequent = F.expr("min(struct(-total_accidents AS negated_count, city))")
    best_matches = patterns.withColumn(
        "best", most_frequent.over(Window.partitionBy("state", "gap_at", "pattern"))
    )
    return (
        best_matches.filter(f"-best.negated_count >= {min_ratio} * total_accidents")
        .filter("levenshtein(city, best.city, 1) = 1")
        .groupBy(*city_counts.columns)
        .agg(
            F.expr("min(best).city AS suggested_city"),
            F.expr("-min(best).negated_count AS suggested_accidents"),
        )
    )


def _filter_match_candidates(city_counts: DataFrame, min_ratio: int) -> DataFrame:
    """Keep names at least ``min_ratio`` times rarer or more frequent than a same-state name of similar length.

    This prunes names with long notes appended, for which pattern generation is quadratic in the name length.
    """
    with_length = city_counts.withColumn("length", F.length("city"))
    length_window = Window.partitionBy("state").orderBy("length").rangeBetween(-1, 1)
    count_bounds = with_length.groupBy("state", "length").agg(
        F.min(F.min("total_accidents")).over(length_window).alias("fewest"),
        F.max(F.max("total_accidents")).over(length_window).alias("most"),
    )
    return (
        with_length.join(prepare_lookup_table(count_bounds), ["state", "length"])
        .filter(
            f"most >= {min_ratio} * total_accidents OR total_accidents >= {min_ratio} * fewest"
        )
        .select(*city_counts.columns)
    )
