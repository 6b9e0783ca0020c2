"""Column expressions: built-in Spark functions only, so they stay inside codegen."""

from snapdiff.functions.codes import is_digit_code, normalize_code
from snapdiff.functions.fingerprint import concat_fingerprint, json_fingerprint
from snapdiff.functions.keys import (
    account_number,
    composite_key,
    is_head_office,
    key_is_complete,
)
from snapdiff.functions.portfolio import (
    PORTFOLIO_TYPE_RULES,
    first_populated,
    is_populated,
    portfolio_type,
)

__all__ = [
    "PORTFOLIO_TYPE_RULES",
    "account_number",
    "composite_key",
    "concat_fingerprint",
    "first_populated",
    "is_digit_code",
    "is_head_office",
    "is_populated",
    "json_fingerprint",
    "key_is_complete",
    "normalize_code",
    "portfolio_type",
]
