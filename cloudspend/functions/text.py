"""String helpers shared by the reports, notifications and transcripts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of user text: Unicode White_Space plus the
# ASCII information separators that Python's str.strip() also removes.
_WS = r"[\p{IsWhite_Space}\x1c-\x1f]"
_STRIP_PATTERN = rf"^{_WS}+|{_WS}+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(text) -> Column:
    """Remove Unicode white space at both ends (unlike trim, which removes only spaces)."""
    return F.regexp_replace(_col(text), _STRIP_PATTERN, "")


def user_name(email) -> Column:
    """Text before the first '@'; the whole value without one; NULL for NULL."""
    return F.substring_index(_col(email), "@", 1)


def cost_object(account_name) -> Column:
    """The digits right after the first '- ' of an account name, else the whole name."""
    name = _col(account_name)
    pos = F.instr(name, "- ")
    after = F.when(pos > 0, F.substring(name, pos + 2, 1 << 30))
    digits = F.nullif(F.regexp_extract(after, r"^([0-9]+)", 1), F.lit(""))
    return F.coalesce(digits, name)


def html_escape(text) -> Column:
    """Escape &, <, >, double and single quotes for HTML text and attributes."""
    out = F.replace(_col(text), F.lit("&"), F.lit("&amp;"))
    for raw, esc in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#39;")):
        out = F.replace(out, F.lit(raw), F.lit(esc))
    return out


def money_text(amount) -> Column:
    """Amount with two decimals and no grouping, e.g. '1234.50'; 'N/A' when NULL."""
    return F.coalesce(F.format_string("%.2f", _col(amount)), F.lit("N/A"))
