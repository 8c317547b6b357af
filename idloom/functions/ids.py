"""Column expressions for IDs. Each takes a column name and is evaluated entirely in the JVM."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, lower

# Noise that feeds add around an ID: padding (space, tab, no-break space), a label prefix and a version suffix.
_PADDING_CHARS = " \t\N{NO-BREAK SPACE}"
_LABEL_PATTERN = r"\Agene:"
_VERSION_PATTERN = r"\.[0-9]+\z"


def match_key(column: str = "ext_id") -> Column:
    """Return the join key used to compare IDs: the lowercased ID, with no trimming or parsing."""
    return lower(column)


def _prefix_sql(column: str) -> str:
    return f"trim(TRAILING '0123456789' FROM {column})"


def id_prefix(column: str = "ext_id") -> Column:
    """Strip the trailing ASCII digits from the ID. An all-digit ID yields an empty string."""
    return expr(_prefix_sql(column))


def id_number(column: str = "ext_id") -> Column:
    """Parse the trailing ASCII digits as a bigint. The result is null if there are none or they overflow."""
    return expr(
        f"try_cast(substring({column}, length({_prefix_sql(column)}) + 1) AS bigint)"
    )


def normalize_id(column: str = "ext_id") -> Column:
    """Lowercase the ID and strip its padding, label prefix, version suffix and leading zeros."""
    trimmed_sql = f"trim(BOTH '{_PADDING_CHARS}' FROM lower({column}))"
    return expr(
        f"trim(LEADING '0' FROM regexp_replace({trimmed_sql}, r'{_LABEL_PATTERN}|{_VERSION_PATTERN}', ''))"
    )


def has_line_break(column: str = "ext_id") -> Column:
    """Check whether the ID contains a line break, which would split it across lines in an ID list."""
    return expr(rf"{column} RLIKE r'[\r\n]'")


def id_shape(column: str = "ext_id") -> Column:
    """Replace each run of letters with `a` and each run of digits with `9`, so `TX_01.2` becomes `a_9.9`."""
    return expr(
        rf"regexp_replace(regexp_replace({column}, r'\p{{L}}+', 'a'), '[0-9]+', '9')"
    )


def id_stem(column: str = "ext_id") -> Column:
    """Extract the ID's leading letters, which usually identify its namespace."""
    return expr(rf"regexp_extract({column}, r'\A\p{{L}}*', 0)")
