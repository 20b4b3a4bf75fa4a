"""The nine wafer defect patterns and the two label encodings used by the models."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_position, coalesce, get, lit, when

PATTERNS = (
    "none",
    "Center",
    "Donut",
    "Edge-Local",
    "Edge-Ring",
    "Local",
    "Random",
    "Scratch",
    "Near-full",
)

# A pattern's code is its index in the codebook. Disposition reports use `none_last`.
CODEBOOKS = {"none_first": PATTERNS, "none_last": (*PATTERNS[1:], PATTERNS[0])}
REPORT_CODEBOOK = "none_last"


def pattern_name(code: Column, codebook: Column) -> Column:
    """Return the pattern name for `code`, or null if the code or codebook is unknown."""
    name_arrays = [
        when(codebook == codebook_name, lit(list(labels)))
        for codebook_name, labels in CODEBOOKS.items()
    ]
    return get(coalesce(*name_arrays), code)


def pattern_code(name: Column, codebook: str = REPORT_CODEBOOK) -> Column:
    """Return the code for a pattern name, or null if the name is unknown."""
    position = array_position(lit(list(CODEBOOKS[codebook])), name)
    return when(position > 0, position - 1).cast("int")
