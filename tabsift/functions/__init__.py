"""Column expressions shared by the operators."""

from tabsift.functions.names import resolve_name, resolve_names
from tabsift.functions.numbers import NUMBER_PATTERN, is_number, parse_number

__all__ = ["NUMBER_PATTERN", "is_number", "parse_number", "resolve_name", "resolve_names"]
