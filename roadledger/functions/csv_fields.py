"""Field parsing and type inference for raw CSV lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadledger.functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN
from roadledger.functions.quoting import quoted
from roadledger.functions.times import parse_timestamp

# RFC 4180: a quote inside a quoted field is doubled, and spaces are part of the field.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Candidate column types, narrowest first. The fallback is 'string', which accepts any value.
INFERRED_TYPES = ("int", "bigint", "double", "date", "timestamp", "boolean")

_INFINITIES = ("Infinity", "+Infinity", "-Infinity", "Inf", "+Inf", "-Inf")
# Matches a field from its opening quote to its closing quote or the end of the line.
_QUOTED_FIELD = r'"(?<![^,]")[^"]*+(?:""[^"]*+)*+"?'


def split_fields(line: str, num_fields: int) -> Column:
    """Parse the first ``num_fields`` fields into a struct of strings. Empty and missing fields are null."""
    return F.from_csv(
        line,
        ", ".join(f"field_{index} string" for index in range(num_fields)),
        CSV_DIALECT,
    )


def field_count(line: str) -> Column:
    """Count the fields in a line. Quoted commas are ignored, and an unclosed quote runs to the end of the line."""
    text = F.col(quoted(line))
    unquoted = F.when(
        text.contains('"'), F.regexp_replace(text, _QUOTED_FIELD, "")
    ).otherwise(text)
    return (
        F.octet_length(unquoted) - F.octet_length(F.replace(unquoted, F.lit(","))) + 1
    )


def _type_bitmask(*types: str) -> int:
    return sum(1 << INFERRED_TYPES.index(name) for name in types)


def compatible_types_mask(field: str, infinite: bool = False) -> Column:
    """Return a bitmask of the types a field can be parsed as. Aggregate with ``bit_and`` for a whole column.

    If ``infinite`` is set, infinity literals are also accepted as doubles.
    """
    text = F.col(quoted(field))
    boolean_mask = F.when(
        F.lower(text).isin("true", "false"), _type_bitmask("boolean")
    ).otherwise(0)
    bigint_value = text.try_cast("bigint")
    integer_mask = (
        F.when(
            bigint_value.between(-(2**31), 2**31 - 1),
            _type_bitmask("int", "bigint", "double"),
        )
        .when(bigint_value.isNotNull(), _type_bitmask("bigint", "double"))
        .otherwise(_type_bitmask("double"))
    )
    is_date = (F.octet_length(text) == 10) & text.rlike(r"\d{4}-\d\d-\d\d")
    datetime_mask = F.when(is_date, _type_bitmask("date", "timestamp")).otherwise(
        _type_bitmask("timestamp")
    )
    # Check alphabetic values first: the first character identifies them, so they skip all regex matching.
    return (
        F.when(
            text.isin("NaN", *(_INFINITIES if infinite else ())),
            _type_bitmask("double"),
        )
        .when(text >= "A", boolean_mask)
        .when(text.rlike(INTEGER_PATTERN), integer_mask)
        .when(text.rlike(DECIMAL_PATTERN), _type_bitmask("double"))
        .when(parse_timestamp(field).isNotNull(), datetime_mask)
        .otherwise(0)
    )


def first_fitting_type(type_set: str) -> Column:
    """Return the narrowest type in the ``type_set`` bitmask, or 'string' if the mask is zero or null."""
    cases = " ".join(
        f"WHEN {quoted(type_set)} & {_type_bitmask(name)} > 0 THEN '{name}'"
        for name in INFERRED_TYPES
    )
    return F.expr(f"CASE {cases} ELSE 'string' END")
