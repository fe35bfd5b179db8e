"""Guardrails: ordered business rules that cap, floor or override a model's score."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.functions.numbers import clamp, to_int
from leadloom.functions.scales import MAX_SCORE, MIN_SCORE
from leadloom.functions.text import contains_any, is_null_or_empty, fill_null
from leadloom.operators.leads import LOST, WON

# Lowercase deal stages and job title substrings matched by the standard rules.
DISQUALIFIED_STAGES = ("disqualified", "churned", "unqualified")
LATE_STAGES = ("contract sent", "proposal sent", "negotiation")
EXECUTIVE_TITLES = ("ceo", "cto", "cro", "chief", "president", "vp")

FAILURE_REASON = "Rule '%s' errored: %s"


class FallibleCondition(NamedTuple):
    """A condition with row-level error handling: `holds` is the result, or `error` says why evaluation failed."""

    holds: Column
    error: Column

    @classmethod
    def unless(
        cls, has_error: Column, error: str, condition: Column
    ) -> FallibleCondition:
        """Report `error` where `has_error` is true. Those rows skip `condition`, so it need not be safe for them."""
        return cls(
            F.when(~fill_null(has_error, False), condition), F.when(has_error, error)
        )

    @classmethod
    def calling(
        cls, predicate: Callable[..., bool], *columns: Column | str
    ) -> FallibleCondition:
        """Evaluate a Python predicate on `columns`, capturing exceptions as row-level errors."""

        def evaluate_row(*values: object) -> tuple[bool | None, str | None]:
            try:
                return bool(predicate(*values)), None
            except Exception as exc:
                return None, str(exc) or type(exc).__name__

        @F.arrow_udf("holds BOOLEAN, error STRING")
        def evaluate_batch(*arrays: pa.Array) -> pa.Array:
            results = map(evaluate_row, *(array.to_pylist() for array in arrays))
            return pa.array(
                results, pa.struct({"holds": pa.bool_(), "error": pa.string()})
            )

        return cls(*(evaluate_batch(*columns)[field] for field in cls._fields))


Condition = Column | FallibleCondition


@dataclass(frozen=True)
class Rule:
    """A rule that clamps the score between `low` and `high` where `condition` is true. Null counts as false.

    An exception in a plain Column condition fails the job, as usual in Spark. If a `FallibleCondition`
    fails, the error is recorded and the rule is skipped for that row only.
    """

    name: str
    condition: Condition
    low: int | None
    high: int | None
    reason: str

    def only_where(self, predicate: Column) -> Rule:
        """Return a copy of this rule that can fire or fail only on rows matching `predicate`."""
        if isinstance(self.condition, FallibleCondition):
            return replace(
                self,
                condition=FallibleCondition(
                    *(F.when(predicate, column) for column in self.condition)
                ),
            )
        return replace(self, condition=predicate & self.condition)

    @classmethod
    def cap(cls, name: str, condition: Condition, value: int, reason: str) -> Rule:
        """Create a rule that caps the score at `value`."""
        return cls(
            name, condition, None, value, f"{reason}, so the score is at most {value}."
        )

    @classmethod
    def floor(cls, name: str, condition: Condition, value: int, reason: str) -> Rule:
        """Create a rule that raises the score to at least `value`."""
        return cls(
            name, condition, value, None, f"{reason}, so the score is at least {value}."
        )

    @classmethod
    def set(cls, name: str, condition: Condition, value: int, reason: str) -> Rule:
        """Create a rule that sets the score to `value`."""
        return cls(name, condition, value, value, f"{reason}, so the score is {value}.")


def standard_rules() -> list[Rule]:
    """Return the eight standard rules over `deal_stage`, `idle_days`, `email`, `phone` and `job_title`.

    Floors are applied last, so they take precedence over caps: a lost deal with an executive scores 40.
    Titles are matched by substring, so "director" (which contains "cto") counts as an executive.
    """
    stage = F.lower("deal_stage")
    idle_days = F.col("idle_days")
    is_executive = contains_any(F.lower("job_title"), EXECUTIVE_TITLES)
    return [
        Rule.cap("closed_lost", stage == LOST, 10, "The deal was lost"),
        Rule.set("closed_won", stage == WON, 100, "The deal was won"),
        Rule.set(
            "disqualified",
            stage.isin(*DISQUALIFIED_STAGES),
            0,
            "The lead is out of the funnel",
        ),
        Rule.cap(
            "stale_lead",
            idle_days > 180,
            20,
            "The lead has been idle for over 180 days",
        ),
        Rule.cap(
            "very_stale_lead",
            idle_days > 365,
            5,
            "The lead has been idle for over 365 days",
        ),
        Rule.cap(
            "no_contact_info",
            is_null_or_empty("email") & is_null_or_empty("phone"),
            30,
            "The contact cannot be reached",
        ),
        Rule.floor(
            "executive_sponsor", is_executive, 40, "The contact is an executive"
        ),
        Rule.floor(
            "contract_sent", stage.isin(*LATE_STAGES), 70, "Terms are on the table"
        ),
    ]


def apply_rules(
    leads: DataFrame, score_col: str, rules: Sequence[Rule] | None = None
) -> DataFrame:
    """Apply the rules in order to `score_col`, treating null as 0.

    Adds `final_score`, `score_delta`, `rules_fired`, `rules_failed` and `rule_reasons` (for both fired and
    failed rules, in rule order). A rule fires whenever its condition is true, even if the score is unchanged.
    """
    rules = standard_rules() if rules is None else rules
    evaluated, fired_flags, running_scores = _trace_rules(leads, score_col, rules)

    def build_label_array(entries: Iterable[tuple[Column, Column | str]]) -> Column:
        arrays = [
            F.when(condition, F.array(F.lit(label))).otherwise(F.array())
            for condition, label in entries
        ]
        return F.concat(F.array().cast("array<string>"), *arrays)

    failures, reasons = [], []
    for rule, fired in zip(rules, fired_flags):
        reasons.append((fired, rule.reason))
        if isinstance(rule.condition, FallibleCondition):
            error = rule.condition.error
            failures.append((error.isNotNull(), rule.name))
            reasons.append(
                (
                    error.isNotNull(),
                    F.format_string(FAILURE_REASON, F.lit(rule.name), error),
                )
            )

    final_score = clamp(F.col("_ruled"), MIN_SCORE, MAX_SCORE)
    return evaluated.withColumn("_ruled", running_scores[-1]).select(
        *leads.columns,
        final_score.cast("int").alias("final_score"),
        to_int(final_score - running_scores[0]).alias("score_delta"),
        build_label_array(zip(fired_flags, [rule.name for rule in rules])).alias(
            "rules_fired"
        ),
        build_label_array(failures).alias("rules_failed"),
        build_label_array(reasons).alias("rule_reasons"),
    )


def rule_impact(
    leads: DataFrame, score_col: str, rules: Sequence[Rule] | None = None
) -> DataFrame:
    """Report how often each rule fires, raises and lowers the running score, and its net score change."""
    rules = standard_rules() if rules is None else rules
    evaluated, fired_flags, running_scores = _trace_rules(leads, score_col, rules)
    deltas = [
        after - before for before, after in zip(running_scores, running_scores[1:])
    ]
    rule_stats = [
        F.struct(
            F.lit(rule.name).alias("rule_name"),
            F.lit(order).alias("rule_order"),
            F.count_if(fired).alias("fired"),
            F.count_if(delta > 0).alias("raised"),
            F.count_if(delta < 0).alias("lowered"),
            fill_null(F.sum(delta), 0).alias("net_points"),
        )
        for order, (rule, fired, delta) in enumerate(
            zip(rules, fired_flags, deltas), start=1
        )
    ]
    return evaluated.agg(F.array(*rule_stats).alias("tallies")).select(
        F.inline("tallies")
    )


def _trace_rules(
    leads: DataFrame, score_col: str, rules: Sequence[Rule]
) -> tuple[DataFrame, list[Column], list[Column]]:
    """Evaluate each condition once, returning the flagged leads, the flags, and the score before and after each rule."""
    conditions = (
        (
            rule.condition.holds
            if isinstance(rule.condition, FallibleCondition)
            else rule.condition
        )
        for rule in rules
    )
    flag_exprs = {
        f"_fired_{index}": condition for index, condition in enumerate(conditions)
    }
    fired_flags = [F.col(name) for name in flag_exprs]
    running_scores = [fill_null(score_col, 0).cast("long")]
    for rule, fired in zip(rules, fired_flags):
        # `least` and `greatest` skip nulls, so the running score is referenced once and the expression
        # grows linearly with the number of rules rather than exponentially.
        running_scores.append(
            F.greatest(
                F.least(running_scores[-1], F.when(fired, rule.high)),
                F.when(fired, rule.low),
            )
        )
    return leads.withColumns(flag_exprs), fired_flags, running_scores
