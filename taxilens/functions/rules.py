"""Named range rules that decide which trips are kept.

A rule bounds one value from below, above or both, with open or closed ends. A NULL value makes the
test NULL, which a filter treats as false, and NaN passes every lower bound but fails every upper
bound, so both are rejected. Rules are plain comparisons, so those on stored columns reach the
Parquet reader as pushed filters.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from taxilens.functions import columns as C


@dataclass(frozen=True)
class RangeRule:
    """Keep rows whose ``column`` lies between ``low`` and ``high``; ``None`` leaves an end open."""

    name: str
    column: str
    low: float | None = None
    high: float | None = None
    low_closed: bool = False
    high_closed: bool = False

    def check(self, value: Column | None = None) -> Column:
        """The rule as a predicate; NULL when the value is NULL."""
        v = F.col(self.column) if value is None else value
        tests = []
        if self.low is not None:
            tests.append(v >= self.low if self.low_closed else v > self.low)
        if self.high is not None:
            tests.append(v <= self.high if self.high_closed else v < self.high)
        if not tests:
            return v.isNotNull()
        out = tests[0]
        for t in tests[1:]:
            out = out & t
        return out

    def passes(self, value: Column | None = None) -> Column:
        """The rule as a strict boolean: NULL counts as failing."""
        return F.coalesce(self.check(value), F.lit(False))

    def check_raw(self) -> Column:
        """The rule on an undecorated trip row, deriving the tested value when needed."""
        builder = C.RAW_EXPRESSIONS.get(self.column)
        return self.check(builder() if builder else None)

    def passes_raw(self) -> Column:
        return F.coalesce(self.check_raw(), F.lit(False))


# The validity rules of a refresh, tested on every loaded trip before anything is derived.
DISTANCE_RULE = RangeRule("distance", C.DISTANCE, low=0, high=100)
FARE_RULE = RangeRule("fare", C.FARE, low=0, high=1000)
PASSENGER_RULE = RangeRule("passengers", C.PASSENGERS, low=0, high=6, high_closed=True)
VALIDITY_RULES = (DISTANCE_RULE, FARE_RULE, PASSENGER_RULE)

# Rules on derived values, tested on valid trips. The fare rate is tested after rounding, so a
# rate of 49.995 becomes 50.0 and fails.
DURATION_RULE = RangeRule("duration", C.DURATION, low=0, high=180)
FARE_PER_MILE_RULE = RangeRule("fare_per_mile", C.FARE_PER_MILE, high=50)
DERIVED_RULES = (DURATION_RULE, FARE_PER_MILE_RULE)

ALL_RULES = VALIDITY_RULES + DERIVED_RULES


def all_of(rules, raw: bool = False) -> Column:
    """Conjunction of rules, NULL-safe: a row with any NULL test fails."""
    tests = [r.passes_raw() if raw else r.passes() for r in rules]
    out = tests[0]
    for t in tests[1:]:
        out = out & t
    return out


def conjunction(rules) -> Column:
    """Conjunction of the plain predicates, for filters (NULL drops the row like false)."""
    out = rules[0].check()
    for r in rules[1:]:
        out = out & r.check()
    return out


def first_failed(rules, raw: bool = True) -> Column:
    """Name of the first rule a row fails, in the given order; NULL when it passes them all."""
    expr = None
    for r in rules:
        failed = ~(r.passes_raw() if raw else r.passes())
        expr = F.when(failed, F.lit(r.name)) if expr is None else expr.when(failed, F.lit(r.name))
    return expr


@dataclass(frozen=True)
class CleaningRules:
    """The rules of one cleaning: validity rules on stored columns, then rules on derived values."""

    validity: tuple = VALIDITY_RULES
    derived: tuple = DERIVED_RULES

    @property
    def all(self) -> tuple:
        return self.validity + self.derived

    def with_bounds(self, name: str, low: float | None = None, high: float | None = None) -> "CleaningRules":
        """A copy with new bounds for the rule called ``name`` (``None`` keeps a bound as it is)."""

        def change(rule: RangeRule) -> RangeRule:
            if rule.name != name:
                return rule
            return RangeRule(rule.name, rule.column, rule.low if low is None else low, rule.high if high is None else high,
                             rule.low_closed, rule.high_closed)

        if name not in {r.name for r in self.all}:
            raise KeyError(f"no rule named {name!r}")
        return CleaningRules(tuple(map(change, self.validity)), tuple(map(change, self.derived)))


# The preset used by every job: the bounds above.
TRIP_RULES = CleaningRules()
