"""SQL expressions for the keys derived from raw die columns."""

from collections.abc import Iterable

GOOD_BIN = 0
PRODUCT_LENGTH = 11
INSERTION_LENGTH = 2

# Maps each measurement category to its one-letter code in a test mode.
CATEGORY_LETTERS = {"PRODUCTIVE": "P", "ENGINEERING": "E", "ANALYSIS": "X"}

_CATEGORY = "CASE meascategory {} ELSE meascategory END".format(
    " ".join(
        f"WHEN '{name}' THEN '{letter}'" for name, letter in CATEGORY_LETTERS.items()
    )
)

# Concatenation of step, sub-step and category letter, e.g. `S11P`. Nulls are skipped.
TEST_MODE = f"concat_ws('', measstep, submeasstep, {_CATEGORY})"

# Test program revision with the dots removed, as used in model names.
TP_VERSION = "replace(testprgrev, '.', '')"

# `lot`, `lot_wafer` or `lot_wafer_site`. For display only; never parsed.
SCOPE_KEY = "concat_ws('_', lot, string(wafer), string(site))"

# A die with a null bin is neither good nor failed.
IS_GOOD = f"sbin = {GOOD_BIN}"
IS_FAILED = f"sbin != {GOOD_BIN}"


def product_sql(product_type: str = "producttype") -> str:
    """Return SQL that strips the variant suffix from a product type."""
    return f"left({product_type}, {PRODUCT_LENGTH})"


def insertion_sql(test_mode: str = "test_mode", length: int = INSERTION_LENGTH) -> str:
    """Return SQL that extracts the test step prefix from a test mode."""
    return f"left({test_mode}, {length})"


def all_not_null_sql(*columns: str) -> str:
    """Return a SQL predicate that is true when all the columns are non-null."""
    return " AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns)


def quoted(name: str) -> str:
    """Quote a column name for SQL expressions and `select`; test parameter names may contain dots and spaces."""
    return "`" + name.replace("`", "``") + "`"


def string_array_sql(values: Iterable[str]) -> str:
    """Build an escaped SQL array literal from arbitrary strings, such as column names from an input file header."""
    escaped = (
        value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        for value in values
    )
    return "array(" + ", ".join(f"'{value}'" for value in escaped) + ")"
