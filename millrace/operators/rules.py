"""Data quality rules: named conditions that either warn about or drop failing rows."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.names import quoted
from millrace.operators.combine import aggregate

WARN = "warn"
DROP = "drop"


@dataclass(frozen=True)
class Rule:
    """A SQL condition that rows should satisfy. A null result counts as a failure."""

    name: str
    condition: str
    action: str = WARN

    def __post_init__(self) -> None:
        if not self.name.isidentifier():
            raise ValueError(f"Rule name {self.name!r} must be a plain identifier")
        if self.action not in (WARN, DROP):
            raise ValueError(f"Rule {self.name} has the unknown action {self.action!r}")

    @property
    def holds(self) -> str:
        """The SQL condition with null coalesced to false."""
        return f"coalesce({self.condition}, false)"


@dataclass(frozen=True)
class Tally:
    """Data quality row counts: evaluated, retained, retained with warnings, and passed per rule."""

    seen: int
    kept: int
    warned: int
    passed: Mapping[Rule, int]

    @classmethod
    def read(cls, rules: Sequence[Rule], counts: Mapping[str, int]) -> "Tally":
        """Build a ``Tally`` from the results of the ``rule_count_aggregates`` expressions."""
        passed = {rule: counts[rule.name] for rule in rules}
        return cls(counts["_seen"], counts["_kept"], counts["_warned"], passed)


def all_rules_condition(rules: Sequence[Rule], action: str | None = None) -> str:
    """Build a SQL predicate for rows that pass all rules, or all rules with the given action."""
    conditions = [rule.holds for rule in rules if action in (None, rule.action)]
    return f"({' AND '.join(conditions) or 'true'})"


def drop_invalid_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Remove rows that fail any ``DROP`` rule."""
    return df.filter(all_rules_condition(rules, DROP))


def rule_count_aggregates(rules: Sequence[Rule]) -> dict[str, str]:
    """Build the SQL aggregates that compute all ``Tally`` row counts in a single pass."""
    valid_condition = all_rules_condition(rules, DROP)
    return {
        "_seen": "count(1)",
        "_kept": f"count_if({valid_condition})",
        "_warned": f"count_if({valid_condition} AND NOT {all_rules_condition(rules, WARN)})",
        **{rule.name: f"count_if({rule.holds})" for rule in rules},
    }


def rule_counts(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one (rule, action, passed, failed) row per rule, even for empty input."""
    structs_sql = ", ".join(
        f"struct({_rule_label_columns(rule)}, {quoted(rule.name)} AS passed,"
        f" _seen - {quoted(rule.name)} AS failed)"
        for rule in rules
    )
    return aggregate(df, [], rule_count_aggregates(rules)).selectExpr(
        f"inline(array({structs_sql}))"
    )


def explode_failed_rules(rules: Sequence[Rule]) -> Column:
    """Return a generator expression that emits one (rule, action) for each rule a row fails."""
    structs_sql = ", ".join(
        f"if({rule.holds}, NULL, struct({_rule_label_columns(rule)}))" for rule in rules
    )
    return F.expr(f"inline(array_compact(array({structs_sql})))")


def _rule_label_columns(rule: Rule) -> str:
    return f"'{rule.name}' AS rule, '{rule.action}' AS action"
