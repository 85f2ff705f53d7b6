"""Normalization and tokenization of titles, plots and URLs."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    transform,
    translate,
    trim,
)

_TERM = r"[\p{L}\p{Nd}]+"
_SCHEME_AND_HOST = r"\A([A-Za-z]+)://([^/:?#]*)"


def lower_ascii(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def normalize_title(title: Column) -> Column:
    """Lowercase ASCII letters, and trim and collapse spaces. Accents are preserved."""
    return lower_ascii(regexp_replace(trim(title), " {2,}", " "))


def terms(text: Column) -> Column:
    """Tokenize text into lowercase runs of Unicode letters or digits."""
    return transform(regexp_extract_all(text, lit(_TERM), 0), lower)


def url_scheme(url: Column) -> Column:
    """Return the lowercase scheme, or '' if the URL doesn't start with `scheme://`."""
    return lower_ascii(regexp_extract(url, _SCHEME_AND_HOST, 1))


def url_host(url: Column) -> Column:
    """Return the lowercase host, or '' if the URL doesn't start with `scheme://`."""
    return lower_ascii(regexp_extract(url, _SCHEME_AND_HOST, 2))
