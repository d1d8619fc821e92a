"""Rules for classifying an override as late."""

import json
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql import Column
from pyspark.sql import functions as F

from afterbill.functions.money import ANNUAL_CAP, FULL_PAYMENT, REFUSED_REASONS

OVERRIDE_STATUSES = (
    "late",
    "suppressed",
    "on_time",
    "unmatched",
    "incomparable",
    "permitted",
)


@dataclass(frozen=True)
class LatenessRule:
    """Configurable rule that determines an override's audit status.

    An override is overdue if its ``logged_at`` column is strictly after the line's commit or, for the
    ``creation_reasons``, strictly after the line's creation. It is suppressed if it agrees with the
    line's payment decision: eligible on a line with one of the ``granted_reasons``, or ineligible on a
    line with one of the ``refused_reasons``. The derived reason 'Hit funding cap' is in neither list;
    ``rule_variant_impact`` shows what adding it would change.

    The expressions read the override's own columns, a boolean ``permitted`` and a struct column with
    the line's commit_date, payment_reason and created_at, which is null if no line matched.
    """

    creation_reasons: tuple[str, ...] = ("mp3override",)
    granted_reasons: tuple[str, ...] = (FULL_PAYMENT, ANNUAL_CAP)
    refused_reasons: tuple[str, ...] = REFUSED_REASONS
    logged_at: str = "updated_at"
    null_keys_match: bool = True

    @classmethod
    def from_json(cls, text: str) -> Self:
        """Parse a rule from JSON such as ``{"logged_at": "created_at"}``, using defaults for omitted options."""
        raw_options = dict(json.loads(text))
        options = {
            name: tuple(value) if isinstance(value, list) else value
            for name, value in raw_options.items()
        }
        field_types = {name: type(value) for name, value in asdict(cls()).items()}
        if invalid_options := [
            name
            for name, value in options.items()
            if type(value) is not field_types.get(name)
        ]:
            raise ValueError(
                f"unknown or mistyped choice: {', '.join(invalid_options)}"
            )
        return cls(**options)

    def deadline(self, line_col: str = "line") -> Column:
        """Return the latest timestamp at which the override is still on time, or null if unknown."""
        creation_deadline = F.when(
            F.col("reason").isin(*self.creation_reasons),
            F.expr(f"{line_col}.created_at"),
        )
        return F.least(F.expr(f"{line_col}.commit_date"), creation_deadline)

    def agrees(self, line_col: str = "line") -> Column:
        """Return whether the override's eligibility matches the line's payment reason, or null if either is null."""
        reason = F.expr(f"{line_col}.payment_reason")
        is_granted = reason.isin(*self.granted_reasons)
        is_refused = reason.isin(*self.refused_reasons)
        return F.when(F.expr("tuition_eligible"), is_granted).when(
            F.expr("NOT tuition_eligible"), is_refused
        )

    def status(self, line_col: str = "line") -> Column:
        """Return one of ``OVERRIDE_STATUSES``. Missing timestamps yield 'incomparable' rather than an error."""
        is_overdue = F.expr(self.logged_at) > self.deadline(line_col)
        unmatched_sql = (
            f"{line_col} IS NULL"
            if self.null_keys_match
            else f"{line_col} IS NULL OR key IS NULL"
        )
        return (
            F.when(F.expr("permitted"), "permitted")
            .when(F.expr(unmatched_sql), "unmatched")
            .when(
                F.expr(f"{self.logged_at} IS NULL OR {line_col}.created_at IS NULL"),
                "incomparable",
            )
            .when(is_overdue & self.agrees(line_col), "suppressed")
            .when(is_overdue, "late")
            .when(F.expr(f"{line_col}.commit_date IS NULL"), "incomparable")
            .otherwise("on_time")
        )


STANDARD_RULE = LatenessRule()
