"""Learn an ordered list of threshold rules from labelled rows, and write it as a Spark expression.

Sequential covering: a rule grows one threshold at a time on two thirds of the
rows, is pruned on the other third, and takes the rows that it covers away
before the next rule is grown.
"""

from __future__ import annotations

from functools import reduce
from math import log2
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class Condition(NamedTuple):
    """``feature`` is above the threshold, or else at most as large."""

    feature: str
    above: bool
    threshold: float

    def holds(self, row: dict[str, float]) -> bool:
        return (row[self.feature] > self.threshold) == self.above


Rule = tuple[Condition, ...]
Row = tuple[dict[str, float], bool]


def _covered(rule: Rule, rows: list[Row]) -> list[Row]:
    return [r for r in rows if all(c.holds(r[0]) for c in rule)]


def _share(rows: list[Row]) -> float:
    """Share of wanted rows, drawn towards one half while there are few."""
    return (sum(wanted for _, wanted in rows) + 1) / (len(rows) + 2)


def _best_condition(rows: list[Row]) -> Condition | None:
    """The threshold that gains most information on the wanted rows that it keeps."""
    total = sum(wanted for _, wanted in rows)
    best, best_gain = None, 0.0
    start = log2(total / len(rows))
    for feature in rows[0][0]:
        ordered = sorted((r[feature], wanted) for r, wanted in rows)
        seen = seen_wanted = 0
        for (value, wanted), (following, _) in zip(ordered, ordered[1:]):
            seen, seen_wanted = seen + 1, seen_wanted + wanted
            if value == following:
                continue
            for above, n, k in ((False, seen, seen_wanted), (True, len(rows) - seen, total - seen_wanted)):
                if k and (gain := k * (log2(k / n) - start)) > best_gain:
                    best, best_gain = Condition(feature, above, (value + following) / 2), gain
    return best


def learn_rules(rows: list[Row], min_share: float = 0.97, max_conditions: int = 4, min_rows: int = 3) -> list[Rule]:
    """Rules that together cover the wanted rows (those whose flag is true).

    A rule is kept if at least ``min_share`` of the rows that it covers in the
    pruning third are wanted; learning ends with the first that isn't, or that
    covers fewer than ``min_rows`` rows.  Rows of one kind only give no rules.
    """
    grow, prune = [r for i, r in enumerate(rows) if i % 3], rows[::3]
    rules: list[Rule] = []
    while 0 < sum(wanted for _, wanted in grow) < len(grow):
        rule: Rule = ()
        left = grow
        while len(rule) < max_conditions and not all(wanted for _, wanted in left):
            condition = _best_condition(left)
            if condition is None:
                break
            rule += (condition,)
            left = _covered(rule, grow)
        shorter = [rule[:n] for n in range(1, len(rule) + 1)]
        rule = max(shorter, key=lambda r: (_share(_covered(r, prune)), -len(r)), default=())
        covered = _covered(rule, prune)
        if not rule or len(covered) < min_rows or sum(wanted for _, wanted in covered) < min_share * len(covered):
            break
        rules.append(rule)
        grow = [r for r in grow if not all(c.holds(r[0]) for c in rule)]
        prune = [r for r in prune if not all(c.holds(r[0]) for c in rule)]
    return rules


def first_rule(rules: list[Rule], feature: dict[str, Column]) -> Column:
    """Number from 1 of the first rule that a row meets, null if none: one ordered conditional expression."""

    def test(c: Condition) -> Column:
        return feature[c.feature] > c.threshold if c.above else feature[c.feature] <= c.threshold

    branches = F.when(F.lit(False), F.lit(0))
    for number, rule in enumerate(rules, 1):
        branches = branches.when(reduce(Column.__and__, map(test, rule)), F.lit(number))
    return branches
