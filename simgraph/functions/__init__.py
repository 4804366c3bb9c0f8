"""Column expressions shared by the operators.

All of them are built from Spark's built-in functions, so they run inside
whole-stage code generation and never call Python per row.
"""

from simgraph.functions.domains import (
    DOMAIN_SEPARATOR,
    VALID_DOMAIN_PATTERN,
    VALID_SEQUENCE_PATTERN,
    bad_domain_tokens,
    bad_sequence_characters,
    domain_set,
    is_present,
    split_domains,
    valid_domains,
    valid_sequence,
)
from simgraph.functions.hashing import h32, sampled
from simgraph.functions.numbers import decimal_literal, parse_number, shortest_text

__all__ = [
    "DOMAIN_SEPARATOR",
    "VALID_DOMAIN_PATTERN",
    "VALID_SEQUENCE_PATTERN",
    "bad_domain_tokens",
    "bad_sequence_characters",
    "decimal_literal",
    "domain_set",
    "h32",
    "is_present",
    "parse_number",
    "sampled",
    "shortest_text",
    "split_domains",
    "valid_domains",
    "valid_sequence",
]
