"""Predicates and normalization for labels and place names."""

import re
import string
import unicodedata
from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# No character beyond the letterlike symbols decomposes canonically into an ASCII letter or digit.
_MAX_FOLDABLE_CODE_POINT = 0x214F


def is_non_empty(text: Column) -> Column:
    """Return whether the text is neither null nor empty. The result is never null."""
    return text.isNotNull() & (text != "")


def normalize_place_name(name: Column | str) -> Column:
    """Trim and lowercase a place name."""
    return F.lower(F.trim(name))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only, independent of locale."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names whose condition is true, in the given order."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )


def fold_text(text: str) -> str:
    """Lowercase the text, strip accents and keep only ASCII letters and digits."""
    return re.sub("[^a-z0-9]", "", unicodedata.normalize("NFD", text).lower())


@cache
def _build_folding_table() -> tuple[str, str]:
    foldable_chars = "".join(
        filter(fold_text, map(chr, range(_MAX_FOLDABLE_CODE_POINT + 1)))
    )
    return foldable_chars, fold_text(foldable_chars)


def folded(text: Column) -> Column:
    """Apply `fold_text` to a column via a translation table; Spark lacks Unicode decomposition."""
    return F.regexp_replace(
        F.translate(text, *_build_folding_table()), "[^a-z0-9]+", ""
    )


def match_label(text: Column, labels: Sequence[str]) -> Column:
    """Return the matching label or null, ignoring case, accents, whitespace and punctuation."""
    label_lookup = F.map_from_arrays(F.lit([*map(fold_text, labels)]), F.lit([*labels]))
    return F.when(text.isin(*labels), text).otherwise(label_lookup[folded(text)])
