"""Text clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Characters that count as white space when stripping user input: ASCII blanks and control
# separators, next line, no-break space and the Unicode space separators.
WHITESPACE_CLASS = (
    r"[\t\n\x{0B}\x{0C}\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
_EDGES = rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space (tabs, newlines and Unicode spaces included)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _EDGES, "")
