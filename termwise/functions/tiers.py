"""Support tiers and the per-college cutoffs used to assign them."""

from __future__ import annotations

import json
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql.functions import when

from termwise.functions.codes import code_of

# Ordered from most support to least.
TIER_1 = "Tier 1"
TIER_2 = "Tier 2"
TIER_3 = "Tier 3"
BASES = ("percentile", "score")


@dataclass(frozen=True)
class Cutoffs:
    """Tier cutoffs for one college: Tier 1 strictly below ``first``, Tier 2 strictly below ``second``.

    ``basis`` selects the value to compare: the student's ``percentile`` within the college or the raw ``score``.
    """

    college: str
    first: float
    second: float
    basis: str = "percentile"

    def __post_init__(self) -> None:
        object.__setattr__(self, "college", code_of(self.college))
        if self.basis not in BASES:
            raise ValueError(
                f"{self.college}: basis must be one of {BASES}, not {self.basis!r}"
            )
        if not 0 <= self.first <= self.second <= 1:
            raise ValueError(
                f"{self.college}: cutoffs must satisfy 0 <= first <= second <= 1"
            )


@dataclass(frozen=True)
class TierPolicy:
    """Tier cutoffs for all colleges. Students with a null or unlisted college default to Tier 3."""

    rules: tuple[Cutoffs, ...]

    def __post_init__(self) -> None:
        if not self.rules or len(set(self.colleges)) < len(self.rules):
            raise ValueError(
                "a policy needs at least one rule and at most one per college"
            )

    @classmethod
    def from_json(cls, text: str) -> TierPolicy:
        """Parse a policy from JSON such as ``{"OH": {"first": 0.42, "second": 0.71, "basis": "score"}, ...}``."""
        return cls(
            tuple(
                Cutoffs(college, **rule) for college, rule in json.loads(text).items()
            )
        )

    @property
    def colleges(self) -> list[str]:
        """The colleges that have a rule."""
        return [rule.college for rule in self.rules]

    def with_rule(self, rule: Cutoffs) -> TierPolicy:
        """Return a copy of the policy with one college's rule added or replaced."""
        return replace(
            self,
            rules=(
                *[
                    existing
                    for existing in self.rules
                    if existing.college != rule.college
                ],
                rule,
            ),
        )

    def tier(self, college: Column, percentile: Column, score: Column) -> Column:
        """Return each student's tier. The cutoffs are inlined in the expression to avoid a join."""
        tier = when(college.isNull(), TIER_3)
        for rule in self.rules:
            value = score if rule.basis == "score" else percentile
            college_tier = (
                when(value < rule.first, TIER_1)
                .when(value < rule.second, TIER_2)
                .otherwise(TIER_3)
            )
            tier = tier.when(college == rule.college, college_tier)
        return tier.otherwise(TIER_3)


# The fraction of students each college has chosen to serve in Tier 1, and in Tiers 1 and 2 combined.
PERCENTILE_POLICY = TierPolicy(
    (
        Cutoffs("DA", 0.22, 0.55),
        Cutoffs("HW", 0.16, 0.54),
        Cutoffs("KK", 0.16, 0.54),
        Cutoffs("MX", 0.05, 0.29),
        Cutoffs("OH", 0.16, 0.54),
        Cutoffs("TR", 0.14, 0.87),
        Cutoffs("WR", 0.09, 0.32),
    )
)

# In the fall, one college uses fixed score cutoffs, regardless of how many students score below them.
MIXED_POLICY = PERCENTILE_POLICY.with_rule(Cutoffs("OH", 0.42, 0.71, basis="score"))
