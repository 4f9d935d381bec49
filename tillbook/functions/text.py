"""Text, number and display helpers; all ``Column -> Column`` built-ins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook import settings
from tillbook.functions.clock import local_time

# White space trimmed from user input: ASCII controls tab to carriage return,
# every Unicode space separator and the byte-order mark.  The same class is
# valid in Java and RE2 regular expressions.
WHITE_SPACE_CLASS = r"[\t\n\x0B\f\r\p{Z}\x{FEFF}]"
_TRIM_PATTERN = rf"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$"

_UPPER_ASCII = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER_ASCII = "abcdefghijklmnopqrstuvwxyz"

# Stored credentials in hashed form start like "$2b$10$": bcrypt prefix,
# variant a, b or y, and a two-digit cost.
HASHED_CREDENTIAL_PATTERN = r"^\$2[aby]\$[0-9]{2}\$"

NO_BREAK_SPACE = "\u00a0"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def unicode_trim(col: Column | str) -> Column:
    """Strip leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(_c(col), _TRIM_PATTERN, "")


def blank_to_null(col: Column | str) -> Column:
    """Trimmed text, or null when nothing is left."""
    t = unicode_trim(col)
    return F.when(t != "", t)


def fold_ascii(col: Column | str) -> Column:
    """Lower-case the ASCII letters A-Z only; other letters are unchanged."""
    return F.translate(_c(col), _UPPER_ASCII, _LOWER_ASCII)


def search_text(col: Column | str) -> Column:
    """Search-box text: trimmed and lower-cased over all of Unicode."""
    return F.lower(unicode_trim(col))


def escape_html(col: Column | str) -> Column:
    """Escape ``& < > " '`` once each (ampersand first); null gives ''."""
    out = F.coalesce(_c(col), F.lit(""))
    for ch, ent in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#39;")):
        out = F.replace(out, F.lit(ch), F.lit(ent))
    return out


def format_rupiah(amount: Column | str) -> Column:
    """Whole rupiah as ``Rp``, a no-break space and dot-grouped digits."""
    digits = F.translate(F.format_number(_c(amount).cast("decimal(20,0)"), 0), ",", ".")
    return F.concat(F.lit("Rp" + NO_BREAK_SPACE), digits)


def format_local_time(ts: Column | str, tz: str = settings.SHOP_TIME_ZONE) -> Column:
    """Indonesian display form of a UTC timestamp, e.g. ``5/3/2024, 07.08.09``."""
    return F.date_format(local_time(ts, tz), "d/M/yyyy, HH.mm.ss")


def method_label(method: Column | str) -> Column:
    """Payment method as shown on reports: upper case, missing read as cash."""
    return F.upper(F.coalesce(_c(method), F.lit(settings.DEFAULT_PAYMENT_METHOD)))


def status_label(is_finalized: Column | str) -> Column:
    return F.when(_c(is_finalized), F.lit(settings.STATUS_FINAL)).otherwise(
        F.lit(settings.STATUS_DRAFT))


def whole_number(value: Column | str) -> Column:
    """A double that holds a whole number, as bigint; null otherwise (also for
    fractions, NaN, infinities and values beyond the bigint range)."""
    v = _c(value)
    as_long = v.try_cast("bigint")
    return F.when(as_long.isNotNull() & (as_long.cast("double") == v), as_long)


def non_negative_whole(value: Column | str) -> Column:
    """Input amount rule of the catalog: missing counts as 0; the value must be
    a whole number >= 0, else null."""
    w = whole_number(F.coalesce(_c(value), F.lit(0.0)))
    return F.when(w >= 0, w)


def normalize_method(method: Column | str) -> Column:
    """Payment method as entered, lower-cased; null or empty means cash.
    No trimming: a padded value stays invalid."""
    m = F.lower(_c(method))
    return F.when(m.isNull() | (m == ""), F.lit(settings.DEFAULT_PAYMENT_METHOD)).otherwise(m)


def role_of(role: Column | str) -> Column:
    """Account role: exactly ``admin`` stays admin, anything else is a user."""
    return F.when(_c(role) == "admin", F.lit("admin")).otherwise(F.lit("user"))


def is_hashed_credential(password: Column | str) -> Column:
    return F.coalesce(_c(password).rlike(HASHED_CREDENTIAL_PATTERN), F.lit(False))
