"""Column expressions: number and date parsing, phase helpers, name quoting."""

from foodlens.functions.dates import month_start, month_text, parse_period
from foodlens.functions.names import quoted
from foodlens.functions.numbers import (
    censored_number, decimal_text, grouped_number, lenient_number, whole_number)
from foodlens.functions.phases import classify_source, phase_3plus

__all__ = [
    "censored_number", "classify_source", "decimal_text", "grouped_number",
    "lenient_number", "month_start", "month_text", "parse_period",
    "phase_3plus", "quoted", "whole_number",
]
