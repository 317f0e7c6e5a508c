"""Reading years, archive markers and status prefixes out of stage names.

Stage names are free text.  Comparisons use ``norm``: the name with the
Turkish capital dotted I replaced by a plain ``i`` and then lower-cased, so
``ARŞİV`` reads as ``arşiv`` whatever the JVM locale.  Names are never trimmed.
"""

from pyspark.sql import Column, functions as F

# A year-like run: a digit 1 or 2 followed by three digits, with no digit boundary.
YEAR_PATTERN = "[12][0-9]{3}"
# The two spellings of the Turkish word for archive that mark an archive stage.
ARCHIVE_WORDS = ("arşiv", "arsiv")
# A year, optional whitespace, then an archive word, anywhere in the normalized name.
ARCHIVE_PATTERN = r"([12][0-9]{3})\s*ar[sş]iv"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def norm(name="stage_name") -> Column:
    """Case-folded stage name, identical on every JVM locale."""
    return F.lower(F.translate(_col(name), "İ", "i"))


def stage_year(name="stage_name") -> Column:
    """First year-like run anywhere in the raw name as an int, else NULL."""
    return F.regexp_substr(_col(name), F.lit(YEAR_PATTERN)).cast("int")


def archive_year(name="stage_name") -> Column:
    """The year directly before the leftmost archive word, else NULL."""
    token = F.regexp_extract(norm(name), ARCHIVE_PATTERN, 1)
    return F.nullif(token, F.lit("")).cast("int")


def name_contains(normalized: Column, text) -> Column:
    """Substring test on a normalized name; ``text`` is a literal or a column."""
    return F.contains(normalized, text if isinstance(text, Column) else F.lit(text))
