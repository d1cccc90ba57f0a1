"""Data quality: declarative rules, single-pass audits, quarantine and the silver quality gate."""

from cupel.quality.audit import (
    ANY_RULE,
    REPORT_COLUMNS,
    AuditLog,
    audit,
    record_audit,
    tallied,
)
from cupel.quality.gate import Gate, estimate_bad_share
from cupel.quality.reports import history, trend
from cupel.quality.rules import (
    FAILED_RULES,
    PASSED,
    BusinessRule,
    Format,
    NotNull,
    Range,
    Referential,
    RuleSet,
    Unique,
)

__all__ = [
    "ANY_RULE",
    "FAILED_RULES",
    "PASSED",
    "REPORT_COLUMNS",
    "AuditLog",
    "BusinessRule",
    "Format",
    "Gate",
    "NotNull",
    "Range",
    "Referential",
    "RuleSet",
    "Unique",
    "audit",
    "estimate_bad_share",
    "history",
    "record_audit",
    "tallied",
    "trend",
]
