"""Text repair expressions for titles, authors and keys. All are native Spark columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mis-decoded accent sequences and their repairs, applied in this order, every match.
# Later rules see the output of earlier ones; the last rule turns any remaining "Ã" into "í".
TITLE_ENCODING_REPAIRS: tuple[tuple[str, str], ...] = (
    ("í²", "ò"),
    ("í¨", "è"),
    ("í¡", "à"),
    ("Ã?Â©", "é"),
    ("Ã?Â", "à"),
    ("Ã³", "ó"),
    ("Ã±", "ñ"),
    ("Ã¡", "á"),
    ("Ã©", "é"),
    ("Ã", "í"),
)

# ASCII white space: space, tab, LF, CR, FF, VT.
ASCII_WS = " \t\n\r\f\u000b"
_WS_CLASS = "[ \\t\\n\\r\\f\\x0B]"


def repair_encoding(col: Column, rules: Sequence[tuple[str, str]] = TITLE_ENCODING_REPAIRS) -> Column:
    """Apply literal search/replace rules in order; each rule replaces every match."""
    for search, repl in rules:
        col = F.replace(col, F.lit(search), F.lit(repl))
    return col


def collapse_ws(col: Column) -> Column:
    """Turn every run of ASCII white space into one space."""
    return F.regexp_replace(col, f"{_WS_CLASS}+", " ")


def trim_ascii_ws(col: Column) -> Column:
    """Trim ASCII white space (not only spaces) from both ends."""
    return F.regexp_replace(col, f"^{_WS_CLASS}+|{_WS_CLASS}+$", "")


def clean_title(col: Column) -> Column:
    """Delete backslashes and double quotes, unescape ``&amp;``, turn ``/`` into ``, ``,
    collapse white space and trim."""
    col = F.translate(col, '\\"', "")
    col = F.replace(col, F.lit("&amp;"), F.lit("&"))
    col = F.replace(col, F.lit("/"), F.lit(", "))
    return F.trim(collapse_ws(col))


def space_initials(col: Column) -> Column:
    """``a.b.marsh`` -> ``A. B. Marsh``: trim spaces, put a space after every dot that is
    followed by a non-space, then capitalise each space-separated word."""
    col = F.regexp_replace(F.trim(col), "\\.(?=\\S)", ". ")
    return F.initcap(col)


def compact_initials(col: Column) -> Column:
    """``a. b. mary-ann`` -> ``A.B.Mary-Ann``: trim white space, drop white space after
    dots, lower-case, then upper-case every letter that starts the text or follows a
    character other than a letter, digit or apostrophe."""
    col = F.lower(F.regexp_replace(trim_ascii_ws(col), "\\.\\s+", "."))
    tokens = F.regexp_extract_all(col, F.lit("([\\p{L}\\p{Nd}']+|[^\\p{L}\\p{Nd}'])"), 1)
    capitalised = F.transform(tokens, lambda t: F.concat(F.upper(F.substring(t, 1, 1)), F.substring(t, 2, 1 << 30)))
    return F.when(col.isNotNull(), F.array_join(capitalised, ""))


def is_exact_digits(col: Column, n: int) -> Column:
    """True when the text is exactly ``n`` ASCII digits (NULL gives false)."""
    return F.coalesce((F.length(col) == n) & col.rlike(f"^[0-9]{{{n}}}$"), F.lit(False))
