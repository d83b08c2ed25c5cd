"""Name normalisation for display, search and matching."""

import unicodedata

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, lit, lower, regexp_replace, trim, upper


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches a regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def strip(text: Column) -> Column:
    """Trim all Unicode white space, including non-breaking spaces."""
    return regexp_replace(text, r"(?U)\A\s++|(?<!\s)\s++\z", "")


def display_form(name: Column) -> Column:
    """Trim a name, collapse its white space and convert it to upper case."""
    return upper(trim(regexp_replace(name, r"(?U)\s+", " ")))


def search_form(text: Column | str) -> Column:
    """Normalise a column or string literal for case- and accent-insensitive comparison."""
    return lower(
        regexp_replace(_decompose_unicode(text, "NFD"), r"[\u0300-\u036F]", "")
    )


def match_key(name: Column) -> Column:
    """Normalise a name to upper-case ASCII words, so that spelling variants compare equal."""
    ascii_only = regexp_replace(_decompose_unicode(name, "NFKD"), r"[^\x00-\x7F]", "")
    return upper(trim(regexp_replace(ascii_only, "[^A-Za-z0-9]+", " ")))


def _decompose_unicode(text: Column | str, form: str) -> Column:
    """Apply Unicode decomposition, using a UDF for columns because Spark has no built-in for it."""
    if isinstance(text, str):
        return lit(unicodedata.normalize(form, text))

    @arrow_udf("string")
    def decompose(values: pa.Array) -> pa.Array:
        return pc.utf8_normalize(values, form)

    return decompose(text)
