"""Text normalisation and formatting functions."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tilth.functions.columns import ColumnOrName, column

# The code points with the Unicode White_Space property.
_WHITESPACE_CODE_POINTS = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITESPACE_CHARS = "".join(map(chr, _WHITESPACE_CODE_POINTS))


def strip_whitespace(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's ``trim`` would leave tabs and non-breaking spaces."""
    return F.btrim(text, F.lit(WHITESPACE_CHARS))


def fold_case(text: ColumnOrName) -> Column:
    """Return a case-insensitive comparison key, handling letters that expand to several characters in upper case."""
    return F.lower(F.upper(text))


def normalize_spelling(text: ColumnOrName, vocabulary: Sequence[str]) -> Column:
    """Strip the text and map it case-insensitively to its spelling in ``vocabulary``, falling back to title case.

    The vocabulary is needed because title-casing alone would corrupt acronyms and mixed-case names.
    """
    raw = column(text)
    stripped = strip_whitespace(text)
    spelling_map = F.create_map(
        *[part for word in vocabulary for part in (fold_case(F.lit(word)), F.lit(word))]
    )
    normalized = F.coalesce(
        F.try_element_at(spelling_map, fold_case(stripped)), F.initcap(stripped)
    )
    return F.when(raw.isin(list(vocabulary)), raw).otherwise(normalized)


def split_list(text: ColumnOrName) -> Column:
    """Split a comma-separated string into an array of trimmed, non-empty items, preserving order."""
    return F.array_remove(
        F.transform(F.split(text, ","), lambda item: F.trim(item)), ""
    )


def format_id(prefix: str, number: ColumnOrName, width: int) -> Column:
    """Format a zero-padded ID such as ``ORD00007``. Numbers longer than ``width`` are not truncated."""
    return F.when(
        column(number).isNotNull(),
        F.format_string(f"%s%0{width}d", F.lit(prefix), number),
    )


def format_amount(
    amount: ColumnOrName, currency: str = "BDT", *, in_millions: bool = False
) -> Column:
    """A display label such as ``BDT 1,234,568`` or ``BDT 1.2M``, with halves going to the even digit."""
    value, scale, suffix = (
        (column(amount) / 1_000_000, 1, "M") if in_millions else (amount, 0, "")
    )
    return F.concat(
        F.lit(f"{currency} "),
        F.format_number(F.bround(value, scale), scale),
        F.lit(suffix),
    )
