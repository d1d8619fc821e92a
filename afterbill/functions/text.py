"""String expressions for composite keys, URLs and case conversion."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def term_key(person_col: str, term_col: str = "term_code") -> Column:
    """Build a composite key from the term code, ``_`` and the person id; null if either is null.

    Both components can contain underscores, so the key is never split back into them.
    """
    return F.expr(f"concat({term_col}, '_', {person_col})")


def build_url(prefix: str, column: str, suffix: str = "") -> Column:
    """Concatenate the prefix, column value and suffix without URL encoding; null if the column is null."""
    return F.concat(F.lit(prefix), column, F.lit(suffix))


def ascii_upper(column: Column | str) -> Column:
    """Uppercase ASCII letters only, so that distinct accented ids do not collide."""
    return F.translate(column, ascii_lowercase, ascii_uppercase)


def ascii_lower(column: Column | str) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(column, ascii_uppercase, ascii_lowercase)
