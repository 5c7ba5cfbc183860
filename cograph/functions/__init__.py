"""Column expressions shared by the readers, writers and operators."""

from cograph.functions.text import (
    DELIMITERS,
    check_no_delimiter,
    fixed4,
    half_up_units,
    source_name,
    strip_one_bom,
    strip_one_cr,
    strip_white_space,
)

__all__ = [
    "DELIMITERS",
    "check_no_delimiter",
    "fixed4",
    "half_up_units",
    "source_name",
    "strip_one_bom",
    "strip_one_cr",
    "strip_white_space",
]
