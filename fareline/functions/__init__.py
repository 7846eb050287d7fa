"""Column-level building blocks: JSON field access, money and calendar keys."""

from fareline.functions import json_fields, money

__all__ = ["json_fields", "money"]
