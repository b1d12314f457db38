"""Parse semicolon-delimited lines with strict quoting.

Spark's CSV functions tolerate malformed quotes and require one schema for all lines, but malformed
quotes in uploads must be reported and each upload has its own header. The regex quantifiers are
possessive, so a line of any length is matched in one pass without a stack overflow.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIELD_PATTERN = r'(?>"(?:[^"]++|"")*+"|[^;"]*+)'


def split_fields(line: Column) -> Column:
    """Split a line into fields, keeping quotes; null unless each is fully quoted or quote-free."""
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(";")), F.lit(f"({_FIELD_PATTERN});"), 1
    )
    has_valid_quoting = line.rlike(rf"^{_FIELD_PATTERN}(?:;{_FIELD_PATTERN})*+\z")
    return F.when(~line.contains('"'), F.split(line, ";")).when(
        has_valid_quoting, fields
    )


def unquote(field: Column) -> Column:
    """Unquote and unescape a field from `split_fields`; return null if the value is empty."""
    inner = field.substr(F.lit(2), F.length(field) - 2)
    text = F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
    return F.when(~field.isin("", '""'), text)
