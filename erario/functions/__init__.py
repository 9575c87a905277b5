"""Column expressions: periods, strict aggregates, ratios and report text."""

from erario.functions.numeric import (
    null_count,
    ratio,
    relative_change,
    round_half_even,
    strict_sum,
)
from erario.functions.periods import (
    month_from_label,
    month_from_parts,
    month_label,
    quarter_code,
    quarter_label,
    quarter_of,
    quarter_tag,
    year_text,
)
from erario.functions.text import (
    fold_name,
    format_amount_br,
    format_percent,
    strip_code_prefix,
)

__all__ = [
    "fold_name",
    "format_amount_br",
    "format_percent",
    "month_from_label",
    "month_from_parts",
    "month_label",
    "null_count",
    "quarter_code",
    "quarter_label",
    "quarter_of",
    "quarter_tag",
    "ratio",
    "relative_change",
    "round_half_even",
    "strict_sum",
    "strip_code_prefix",
    "year_text",
]
