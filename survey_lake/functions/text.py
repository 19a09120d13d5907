"""Text normalization for names, labels, contact details and comments."""

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from survey_lake.functions import ColumnOrName, as_column


def has_text(text: ColumnOrName) -> Column:
    """Return false if the string is null, empty or only spaces, and true otherwise."""
    return F.coalesce(F.trim(text) != "", F.lit(False))


def label(text: ColumnOrName) -> Column:
    """Trim and lowercase a label so that its variants compare equal. Blank strings become null."""
    return F.when(F.trim(text) != "", F.lower(F.trim(text)))


def labels(texts: ColumnOrName) -> Column:
    """Normalize and deduplicate an array of labels, dropping nulls and blanks. A null array becomes empty."""
    normalized = F.array_distinct(
        F.array_compact(F.transform(texts, lambda text: label(text)))
    )
    return F.coalesce(normalized, F.array())


def format_list(texts: ColumnOrName) -> Column:
    """Format a string array as ``[a, b]``, without escaping and with null elements as ``null``."""
    return as_column(texts).cast("string")


def email_address(text: ColumnOrName) -> Column:
    """Trim and lowercase an email address, returning null if it has no ``@``."""
    return F.when(as_column(text).contains("@"), F.lower(F.trim(text)))


def phone_digits(text: ColumnOrName) -> Column:
    """Extract the digits of a phone number, returning null for all-zero placeholders."""
    return F.when(as_column(text).rlike("[1-9]"), F.regexp_replace(text, "[^0-9]", ""))


def tax_id_text(number: ColumnOrName) -> Column:
    """Zero-pad a personal tax id to 11 digits, returning null if it is not positive or is too long."""
    number = as_column(number)
    return F.when(number.between(1, 10**11 - 1), F.lpad(number.cast("string"), 11, "0"))


def pseudonymize(value: Column, secret: Column) -> Column:
    """Return a deterministic SHA-256 pseudonym for ``value`` that cannot be recomputed without the secret."""
    return F.sha2(F.concat(secret, F.lit(":"), value), 256)


@cache
def _build_accent_mapping() -> tuple[str, str]:
    """Return the accented lowercase letters and their a-z base letters as parallel strings for ``translate``.

    All such letters are in the Latin blocks, below U+1F00.
    """
    base_letters = {
        letter: unicodedata.normalize("NFD", letter)[0]
        for letter in map(chr, range(0x80, 0x1F00))
    }
    ascii_mapping = {
        letter: base for letter, base in base_letters.items() if "a" <= base <= "z"
    }
    return "".join(ascii_mapping), "".join(ascii_mapping.values())


def terms(text: ColumnOrName, min_length: int = 3) -> Column:
    """Tokenize text into distinct words, ignoring case, accents and Unicode normalization form."""
    without_marks = F.regexp_replace(F.lower(text), r"\p{M}+", "")
    unaccented = F.translate(without_marks, *_build_accent_mapping())
    return F.array_distinct(
        F.regexp_extract_all(unaccented, F.lit(f"[a-z]{{{min_length},}}"), 0)
    )
