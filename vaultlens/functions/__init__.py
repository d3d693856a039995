"""Column expressions: numbers, dates, canonical text, display formats and labels."""

from .dates import month_of, month_start
from .labels import (
    efficiency_status,
    health_score,
    health_status,
    is_profitable,
    risk_level,
    sector_risk_band,
)
from .numeric import pct_or_null, round1, round2, safe_pct, share_of_total, zero_if_missing
from .text import (
    canonical,
    canonical_account_type,
    canonical_country,
    canonical_sector,
    canonical_segment,
    canonical_transaction_type,
    folded,
    format_currency,
    format_id,
    format_percentage,
    format_score,
    is_deposit_type,
    matches,
    trimmed,
)

__all__ = [
    "canonical",
    "canonical_account_type",
    "canonical_country",
    "canonical_sector",
    "canonical_segment",
    "canonical_transaction_type",
    "efficiency_status",
    "folded",
    "format_currency",
    "format_id",
    "format_percentage",
    "format_score",
    "health_score",
    "health_status",
    "is_deposit_type",
    "is_profitable",
    "matches",
    "month_of",
    "month_start",
    "pct_or_null",
    "risk_level",
    "round1",
    "round2",
    "safe_pct",
    "sector_risk_band",
    "share_of_total",
    "trimmed",
    "zero_if_missing",
]
