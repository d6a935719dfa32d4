"""DataFrame helpers shared by the operators. None of them runs Python on the executors."""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadledger.functions.quoting import quoted
from roadledger.scratch import prepare_lookup_table, write_scratch_table
from roadledger.session import session_settings

_SAMPLE_HASH_RANGE = 1 << 52
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def text_key(text: Column | str = "text") -> Column:
    """Return a 96-bit content hash. It is the join key for results, so document IDs may be null or duplicated."""
    return F.substring(F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256)), 1, 12)


def lower_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def carried(columns: Sequence[str]) -> Column:
    """Pack passthrough columns into the ``carried`` struct to avoid column name collisions."""
    if not columns:
        raise ValueError(
            "carry at least one column, by which to tell the rows of the result apart"
        )
    return F.struct(*map(quoted, columns)).alias("carried")


def unpack_passthrough_columns(df: DataFrame) -> DataFrame:
    """Flatten the ``carried`` struct ahead of the output columns. Output columns take precedence on name collisions."""
    output_cols = [name for name in df.columns if name != "carried"]
    passthrough_cols = [
        name
        for name in df.schema["carried"].dataType.names
        if name.lower() not in output_cols
    ]
    return df.select(
        *(f"carried.{quoted(name)}" for name in passthrough_cols), *output_cols
    )


def materialize_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize an intermediate result and count its rows, then clean up the shuffle files it no longer needs."""
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return write_scratch_table(df)


def join_on_text_key(
    docs: DataFrame, lookup_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join documents to a lookup table with one row per text ``key``.

    The document columns are nested in the ``doc`` struct to avoid column name collisions.
    """
    keyed_docs = docs.select(F.struct("*").alias("doc"), text_key().alias("key"))
    return keyed_docs.join(prepare_lookup_table(lookup_df), "key", how)


def bounded_sample(df: DataFrame, max_rows: int, *keys: str) -> DataFrame:
    """Return a deterministic sample of at most ``max_rows`` rows, selected by a hash of ``keys``."""
    hashed = df.select(
        F.struct("*").alias("row"),
        F.pmod(F.xxhash64(*keys), F.lit(_SAMPLE_HASH_RANGE)).alias("draw"),
    )
    # Pre-filter to keep the final sort small regardless of the number of partitions.
    threshold = _SAMPLE_HASH_RANGE * 1.25 * max_rows / max(df.count(), 1)
    return (
        hashed.filter(F.col("draw") < threshold)
        .orderBy("draw")
        .limit(max_rows)
        .select("row.*")
    )
