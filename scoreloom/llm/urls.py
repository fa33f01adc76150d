"""Column expressions for parsing URLs. All components are empty if the URL is null or has no ``://``."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_WORD_PATTERN = r"\p{L}[\p{L}\p{N}]*"


def extract_host(url_column: str) -> Column:
    """Extract the host: the text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lowercased."""
    return F.translate(
        _extract_url_part(url_column, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url_column: str) -> Column:
    """Extract the path: the text after the host up to ``?``, ``#`` or the end."""
    return _extract_url_part(url_column, 2)


def tokenize_url(url_column: str) -> Column:
    """Return sorted, distinct, lowercase tokens prefixed by component, e.g. ``host:shop``. Bare numbers are skipped."""

    def tokenize_part(prefix: str, group_index: int) -> Column:
        words = F.regexp_extract_all(
            F.lower(_extract_url_part(url_column, group_index)), F.lit(_WORD_PATTERN), 0
        )
        return F.transform(words, lambda word: F.concat(F.lit(f"{prefix}:"), word))

    return F.sort_array(
        F.array_distinct(
            F.concat(
                tokenize_part("host", 1),
                tokenize_part("path", 2),
                tokenize_part("query", 3),
            )
        )
    )


def _extract_url_part(url_column: str, group_index: int) -> Column:
    return F.coalesce(
        F.regexp_extract(url_column, _URL_PARTS_PATTERN, group_index), F.lit("")
    )
