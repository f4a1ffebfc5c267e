"""Column-level helpers: strict text parsing, address normalisation, notes."""

from snapsync.functions.parsing import (
    parse_decimal,
    parse_int,
    parse_key,
    parse_date,
    parse_instant,
    text_or_empty,
)
from snapsync.functions.text import normal_mail, audit_note

__all__ = [
    "parse_decimal", "parse_int", "parse_key", "parse_date", "parse_instant",
    "text_or_empty", "normal_mail", "audit_note",
]
