"""Column expressions: null handling, code decoding, discount and tax arithmetic, text rendering."""

from tidemark.functions.columns import (
    GENDER_CODES,
    PAYMENT_PREFIXES,
    allocate_discount,
    code_prefix,
    decode,
    decode_gender,
    decode_payment_method,
    empty_time,
    extract_vat,
    null_to_empty,
    null_to_zero,
    timestamp_to_text,
)

__all__ = [
    "GENDER_CODES",
    "PAYMENT_PREFIXES",
    "allocate_discount",
    "code_prefix",
    "decode",
    "decode_gender",
    "decode_payment_method",
    "empty_time",
    "extract_vat",
    "null_to_empty",
    "null_to_zero",
    "timestamp_to_text",
]
