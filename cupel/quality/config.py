"""Config-driven data quality checks, defined for example in a JSON file::

    {
      "table": "customer_updates",
      "threshold": 0.05,
      "rules": [
        {"kind": "not_null", "name": "has_customer", "column": "customer_id"},
        {"kind": "referential", "name": "known_customer", "column": "customer_id",
         "lookup": "shop_customers", "lookup_column": "customer_id"}
      ]
    }

Each rule specifies its ``kind`` and the fields of the matching class in ``cupel.quality.rules``.
"""

from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame

from cupel.errors import UsageError
from cupel.quality.audit import ANY_RULE, AuditLog, audit
from cupel.quality.rules import (
    BusinessRule,
    Format,
    NotNull,
    Range,
    Referential,
    Rule,
    RuleSet,
    Unique,
)

RULE_KINDS = {
    "not_null": NotNull,
    "range": Range,
    "uniqueness": Unique,
    "referential": Referential,
    "business_logic": BusinessRule,
    "format": Format,
}

TableReader = Callable[[str], DataFrame]


def rule_from_config(rule_config: Mapping[str, Any], table_reader: TableReader) -> Rule:
    """Build a rule from its config, using ``table_reader`` to load any lookup table by name."""
    fields = dict(rule_config)
    kind = fields.pop("kind", None)
    if kind not in RULE_KINDS:
        raise UsageError(
            f"a rule's kind is one of {', '.join(RULE_KINDS)}, not {kind!r}"
        )
    if "lookup" in fields:
        fields["lookup"] = table_reader(fields["lookup"])
    try:
        return RULE_KINDS[kind](**fields)
    except TypeError as error:
        raise UsageError(
            f"rule {rule_config.get('name')!r} is declared wrongly: {error}"
        ) from error


def run_configured_check(
    config: Mapping[str, Any],
    table_reader: TableReader,
    audit_log: AuditLog,
    run_id: str | None = None,
) -> DataFrame:
    """Audit the configured table and return the stored rows; ``any_rule`` is the overall result."""
    if missing_keys := [
        key for key in ("table", "threshold", "rules") if key not in config
    ]:
        raise UsageError(f"the check declares no {' and no '.join(missing_keys)}")
    rules = RuleSet(
        rule_from_config(rule_config, table_reader) for rule_config in config["rules"]
    )
    audit_df = audit(
        table_reader(config["table"]), rules, config["threshold"], overall=ANY_RULE
    )
    return audit_log.append(audit_df, run_id)
