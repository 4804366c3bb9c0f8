"""Expressions over the text fields of a protein record."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# InterPro ids in an export are separated by a semicolon, usually with one at the end.
DOMAIN_SEPARATOR = ";"
# A sequence is valid when it uses only the twenty standard amino-acid letters.
VALID_SEQUENCE_PATTERN = r"\A[ACDEFGHIKLMNPQRSTVWY]*\z"
STANDARD_AMINO_ACIDS = "ACDEFGHIKLMNPQRSTVWY"
# A well-formed InterPro id is 'IPR' followed by ASCII digits.
VALID_DOMAIN_PATTERN = r"\AIPR[0-9]+\z"

def _empty_list() -> Column:
    return F.array().cast("array<string>")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_present(c: Column | str) -> Column:
    """True when a text field is neither null nor empty; white space counts as present."""
    c = _col(c)
    return c.isNotNull() & (c != "")


def split_domains(text: Column | str, keep_empty: bool = False, separator: str = DOMAIN_SEPARATOR) -> Column:
    """Split domain text into its tokens, in order, with repeats, untrimmed.

    A null text gives an empty list.  Empty pieces, such as the one a trailing
    separator leaves, are dropped unless ``keep_empty`` is set; keeping them
    reproduces tokenisers that count the empty piece as a shared domain.
    """
    text = _col(text)
    pieces = F.split(text, _regex_quote(separator), -1)
    if not keep_empty:
        pieces = F.array_remove(pieces, "")
    return F.when(text.isNull(), _empty_list()).otherwise(pieces)


def domain_set(domains: Column | str) -> Column:
    """The distinct tokens of a domain list, sorted by code point.

    Sorting makes equal sets equal values, so they can be grouped and joined.
    """
    return F.array_sort(F.array_distinct(_col(domains)))


def valid_domains(domains: Column | str) -> Column:
    """Keep the well-formed InterPro ids of a domain list, in order, with repeats."""
    return F.filter(_col(domains), lambda d: d.rlike(VALID_DOMAIN_PATTERN))


def valid_sequence(sequence: Column | str) -> Column:
    """True when the sequence uses only the twenty standard letters; empty passes, null fails."""
    return F.coalesce(_col(sequence).rlike(VALID_SEQUENCE_PATTERN), F.lit(False))


def bad_sequence_characters(sequence: Column | str) -> Column:
    """Distinct characters of a sequence outside the standard letters, sorted; empty for null."""
    seq = _col(sequence)
    chars = F.array_remove(F.split(seq, "", -1), "")
    bad = F.filter(chars, lambda ch: ~F.lit(STANDARD_AMINO_ACIDS).contains(ch))
    return F.when(seq.isNull(), _empty_list()).otherwise(F.array_sort(F.array_distinct(bad)))


def bad_domain_tokens(text: Column | str) -> Column:
    """Distinct non-empty pieces of domain text that are not well-formed ids, sorted."""
    tokens = split_domains(text)
    bad = F.filter(tokens, lambda d: ~d.rlike(VALID_DOMAIN_PATTERN))
    return F.array_sort(F.array_distinct(bad))


def _regex_quote(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in text)
