"""Scalar Column functions: text parsing, calendar keys and exact money sums."""

from tillstream.functions.calendar import (
    calendar_columns,
    date_from_key,
    date_key,
    day_name,
    iso_day_of_week,
    month_name,
)
from tillstream.functions.money import as_money_decimal, exact_sum, money_sum, round_money
from tillstream.functions.parsing import (
    NULL_TOKENS,
    canonical_customer_id,
    null_if_blank,
    null_if_token,
    parse_local_timestamp,
    parse_price,
    parse_quantity,
    trim_spaces,
)

__all__ = [
    "NULL_TOKENS",
    "as_money_decimal",
    "calendar_columns",
    "canonical_customer_id",
    "date_from_key",
    "date_key",
    "day_name",
    "exact_sum",
    "iso_day_of_week",
    "money_sum",
    "month_name",
    "null_if_blank",
    "null_if_token",
    "parse_local_timestamp",
    "parse_price",
    "parse_quantity",
    "round_money",
    "trim_spaces",
]
