"""Column expressions shared by the table operators."""

from vitrine.functions.text import null_tokens_to_null, packed_key, title_case, unpacked_key, upper_case
from vitrine.functions.timeparse import (
    is_valid_timestamp_text,
    calendar_days,
    calendar_month,
    calendar_quarter,
    elapsed_days,
    month_index,
    parse_timestamp,
)
from vitrine.functions.labels import customer_segment, late_flag, sentiment, spend_tier
from vitrine.functions.numeric import (
    money,
    money_mean,
    money_sum,
    normal_two_sided_p,
    percent,
    round_half_away,
    round_half_even,
)

__all__ = [
    "null_tokens_to_null",
    "packed_key",
    "title_case",
    "unpacked_key",
    "upper_case",
    "is_valid_timestamp_text",
    "calendar_days",
    "calendar_month",
    "calendar_quarter",
    "elapsed_days",
    "month_index",
    "parse_timestamp",
    "customer_segment",
    "late_flag",
    "sentiment",
    "spend_tier",
    "money",
    "money_mean",
    "money_sum",
    "normal_two_sided_p",
    "percent",
    "round_half_away",
    "round_half_even",
]
