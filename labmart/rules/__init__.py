"""Load and apply scoring rules: optimal ranges, red-flag bounds and recommendations."""

from labmart.rules.editions import load_rule_catalog

__all__ = ["load_rule_catalog"]
