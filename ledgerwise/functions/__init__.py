"""Column-level rules shared by every job: parsing, blank tests, rounding."""

from ledgerwise.functions.cleaning import (
    PLACEHOLDER_EMAIL,
    FALLBACK_RATE,
    BASE_CURRENCY,
    phone_digits,
    signup_timestamp,
    signup_day,
    is_unicode_blank,
    is_space_blank,
    filled_email,
    is_valid_amount,
    is_missing_amount,
    order_day,
    iso_day,
    round_cents,
    usable_rate,
    cohort_of,
    days_late,
)

__all__ = [
    "PLACEHOLDER_EMAIL",
    "FALLBACK_RATE",
    "BASE_CURRENCY",
    "phone_digits",
    "signup_timestamp",
    "signup_day",
    "is_unicode_blank",
    "is_space_blank",
    "filled_email",
    "is_valid_amount",
    "is_missing_amount",
    "order_day",
    "iso_day",
    "round_cents",
    "usable_rate",
    "cohort_of",
    "days_late",
]
