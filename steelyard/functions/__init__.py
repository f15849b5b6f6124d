"""Column expressions shared by the operators; all run inside Spark's codegen."""

from .expressions import (
    EM_DASH, PESO, compact_money, general_number, initials, money, month_label, month_title,
    or_default, padded_code, relabel, short_name, stock_status, to_payload, trimmed_number, VAT_RATE,
)
