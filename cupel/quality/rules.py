"""The six data quality rule types and ``RuleSet``, which applies them to a DataFrame.

A rule defines a violation condition. A condition that evaluates to null is not a violation, so
every row either passes or fails, and only ``NotNull`` rejects missing values.
"""

import operator
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, expr, isnull, lit, when

from cupel.errors import UsageError
from cupel.functions.text import is_full_match, quoted
from cupel.operators.joins import flag_unmatched

PASSED = "_dq_passed"
FAILED_RULES = "failed_rules"


@dataclass(frozen=True)
class NotNull:
    """The column must not be null. With ``nor_empty``, empty strings are also rejected."""

    name: str
    column: str
    nor_empty: bool = False

    def broken(self) -> Column:
        column = quoted(self.column)
        return expr(
            f"{column} IS NULL" + (f" OR {column} = ''" if self.nor_empty else "")
        )

    def kept(self) -> Column:
        return ~self.broken()


@dataclass(frozen=True)
class Range:
    """The value must be between ``low`` and ``high`` inclusive, and greater than ``above``."""

    name: str
    column: str
    low: float | None = None
    high: float | None = None
    above: float | None = None

    def __post_init__(self):
        bounds = [
            bound for bound in (self.low, self.high, self.above) if bound is not None
        ]
        if not bounds or not all(isinstance(bound, int | float) for bound in bounds):
            raise UsageError(
                f"range rule {self.name!r} needs at least one bound, all numbers"
            )

    def broken(self) -> Column:
        bounds_by_op = {"<": self.low, ">": self.high, "<=": self.above}
        return expr(
            " OR ".join(
                f"{quoted(self.column)} {op} {bound}"
                for op, bound in bounds_by_op.items()
                if bound is not None
            )
        )

    def kept(self) -> Column:
        return isnull(quoted(self.column)) | ~self.broken()


@dataclass(frozen=True)
class Format:
    """The entire string must match a Java regular expression."""

    name: str
    column: str
    pattern: str

    def broken(self) -> Column:
        return ~is_full_match(col(quoted(self.column)), self.pattern)


@dataclass(frozen=True)
class BusinessRule:
    """A row is invalid when the SQL predicate ``bad_when``, which may use any column, is true."""

    name: str
    bad_when: str

    def broken(self) -> Column:
        return expr(self.bad_when)


@dataclass(frozen=True)
class Referential:
    """The column's value must exist in ``lookup_column`` of the lookup table."""

    name: str
    column: str
    lookup: DataFrame
    lookup_column: str

    def look_up(self, df: DataFrame) -> DataFrame:
        """Add the unmatched-key flag column that ``broken`` reads."""
        return flag_unmatched(
            df, self.column, self.lookup, self.lookup_column, self._mark
        )

    def broken(self) -> Column:
        return col(quoted(self._mark))

    @property
    def _mark(self) -> str:
        return f"_broke_{self.name}"


@dataclass(frozen=True)
class Unique:
    """The key must be unique. Audits count duplicated keys, but individual rows are not flagged."""

    name: str
    columns: Sequence[str]


Rule = NotNull | Range | Format | BusinessRule | Referential | Unique


class RuleSet:
    """A collection of uniquely named rules, in reporting order."""

    def __init__(self, rules: Iterable[Rule]):
        self.rules = tuple(rules)
        self.names = [rule.name for rule in self.rules]
        duplicate_names = [
            name for name, count in Counter(self.names).items() if count > 1
        ]
        if duplicate_names:
            raise UsageError(
                f"more than one rule is named {', '.join(duplicate_names)}"
            )
        if not self.rules:
            raise UsageError("a rule set needs at least one rule")

    def conditions(self) -> dict[str, Column]:
        """Map row-level rule names to violation conditions. Apply ``look_up`` to the data first."""
        return {
            rule.name: rule.broken()
            for rule in self.rules
            if not isinstance(rule, Unique)
        }

    def any_broken(self) -> Column:
        """Return whether a row prepared by ``look_up`` violates any rule. Never null."""
        return reduce(operator.or_, self.conditions().values(), lit(False)).eqNullSafe(
            True
        )

    def none_broken(self) -> Column:
        """Return the negation of ``any_broken`` in a form suited to Parquet predicate pushdown."""
        predicates = (
            (
                rule.kept()
                if isinstance(rule, NotNull | Range)
                else ~rule.broken().eqNullSafe(True)
            )
            for rule in self.rules
            if not isinstance(rule, Unique)
        )
        return reduce(operator.and_, predicates, lit(True))

    def columns_among(self, column_names: Iterable[str]) -> list[str]:
        """Return the subset of ``column_names`` referenced by at least one rule."""
        referenced = set()
        for rule in self.rules:
            if isinstance(rule, BusinessRule):
                referenced.update(
                    token.strip("`")
                    for token in re.findall(r"`[^`]+`|\w+", rule.bad_when)
                )
            else:
                referenced.update(
                    rule.columns if isinstance(rule, Unique) else [rule.column]
                )
        return [name for name in column_names if name in referenced]

    def replacing(self, *overrides: Rule) -> "RuleSet":
        """Return a new rule set in which each override replaces the rule with the same name."""
        overrides_by_name = {rule.name: rule for rule in overrides}
        if unknown_names := overrides_by_name.keys() - set(self.names):
            raise UsageError(f"no rule is named {', '.join(sorted(unknown_names))}")
        return RuleSet(overrides_by_name.get(rule.name, rule) for rule in self.rules)

    def look_up(self, df: DataFrame) -> DataFrame:
        """Apply the lookup joins required by referential rules, preserving the row count."""
        for rule in self.rules:
            if isinstance(rule, Referential):
                df = rule.look_up(df)
        return df

    def flag(self, df: DataFrame) -> DataFrame:
        """Add the non-null ``_dq_passed`` flag column."""
        return self.look_up(df).select(
            *_quote_columns(df), self.none_broken().alias(PASSED)
        )

    def passed(self, df: DataFrame) -> DataFrame:
        """Return the rows with no rule violations."""
        return self.flag(df).filter(PASSED).drop(PASSED)

    def quarantined(self, df: DataFrame) -> DataFrame:
        """Return invalid rows with a comma-separated list of violated rules in ``failed_rules``."""
        failed_rule_names = [
            when(condition, name) for name, condition in self.conditions().items()
        ]
        return (
            self.look_up(df)
            .filter(self.any_broken())
            .select(
                *_quote_columns(df),
                concat_ws(",", *failed_rule_names).alias(FAILED_RULES),
            )
        )


def _quote_columns(df: DataFrame) -> list[str]:
    return [quoted(name) for name in df.columns]
