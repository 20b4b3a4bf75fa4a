"""SQL expressions for strict string parsing. Malformed values become null instead of failing the job.

Spark's built-in casts are too lenient for tester data: they parse `1d` as 1 and accept `nan` as a number.
"""

NUMBER_PATTERN = r"^ *[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)? *\z"
INTEGER_PATTERN = r"^[+-]?\d+\z"
TIME_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d\z"

# Matches a comma and a quoted (group 1) or unquoted (group 2) field. A truncated line may lack the closing quote.
_CSV_FIELD = r',(?:"((?:[^"]++|"")*+)"?|([^,]*+))'

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _cast_if_matches(text: str, pattern: str, data_type: str) -> str:
    return (
        f"CASE WHEN {text} RLIKE r'{pattern}' THEN try_cast({text} AS {data_type}) END"
    )


def number_sql(text: str) -> str:
    """Return SQL that parses a decimal number as a double, allowing a sign, an exponent and surrounding spaces."""
    return _cast_if_matches(text, NUMBER_PATTERN, "double")


def integer_sql(text: str) -> str:
    """Return SQL that parses an optionally signed integer within the int range."""
    return _cast_if_matches(text, INTEGER_PATTERN, "int")


def time_sql(text: str) -> str:
    """Return SQL that parses a valid `yyyy-MM-dd HH:mm:ss` as `timestamp_ntz`, with a space or `T` separator."""
    return _cast_if_matches(text, TIME_PATTERN, "timestamp_ntz")


def fields_sql(line: str) -> str:
    """Return SQL that splits a CSV line into unquoted fields.

    Fields never contain line breaks, so a newline is safe to use as an intermediate delimiter.
    """
    newline_delimited = (
        rf"substr(regexp_replace(concat(',', {line}), r'{_CSV_FIELD}', '\n$1$2'), 2)"
    )
    return rf"""if(contains({line}, '"'), split(replace({newline_delimited}, '""', '"'), '\n'), split({line}, ','))"""


def time_from_seconds_sql(seconds: str) -> str:
    """Return SQL that converts epoch seconds to `timestamp_ntz`, regardless of the session time zone."""
    return f"{_EPOCH} + INTERVAL 1 SECOND * {seconds}"


def seconds_from_time_sql(time: str) -> str:
    """Return SQL that converts `timestamp_ntz` to whole epoch seconds, regardless of the session time zone."""
    return f"CAST({time} - {_EPOCH} AS bigint)"
