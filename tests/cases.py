"""Helpers for handwritten test scenarios. All names and ids are synthetic, and times are days since 2024-01-01."""

from collections import Counter, defaultdict
from collections.abc import Callable
from datetime import datetime, timedelta
from pathlib import Path

from afterbill.sources.schemas import SCHEMAS
from tests.builders import at, payload, write_tables

PAID = "Full Payment Facilitated"
REFUSED = "Ineligible"
PARTLY_PAID = "Hit funding cap"
UNPAID = "Other Payment Status"
SECONDS_PER_DAY = 86_400
# One microsecond, in days.
MICROSECOND_IN_DAYS = 1 / SECONDS_PER_DAY / 1_000_000


def rows(*expected: tuple) -> Counter:
    """Return the rows as a multiset, so comparisons ignore order but count duplicates."""
    return Counter(expected)


class ScenarioBuilder:
    """Builder for source tables, seeded with schools 1 and 2, employers x and y, and staff users 1 to 3.

    Rows default to term T at school 1, and a student's ``member_uuid`` defaults to ``m`` plus the student id.
    Row ids auto-increment from 1 in each table.
    """

    def __init__(self, spark, base_dir: Path):
        self._spark = spark
        self._folder = base_dir
        self._tables = defaultdict(list)
        for uuid in ("s1", "s2", "x", "y"):
            self.add("partners", uuid=uuid, name=uuid.upper())
        for name in ("Doe", "Doe", None):
            self.add("staff_users", last_name=name)

    def add(self, table_name: str, **values) -> int:
        """Add a row and return its id."""
        timestamp_cols = {
            name
            for name, dtype in SCHEMAS[table_name].items()
            if dtype == "timestamp" and values.get(name) is not None
        }
        row = (
            {"id": len(self._tables[table_name]) + 1}
            | values
            | {name: at(values[name]) for name in timestamp_cols}
        )
        self._tables[table_name].append(row)
        return row["id"]

    def state(
        self, line_id: int | None, name: str | None, day: float | None, **fields
    ) -> int:
        values = dict(
            student_term_line_item_id=line_id, name=name, set_on=day, synced_at=day or 0
        )
        return self.add("line_item_states", **values | fields)

    def decision(
        self,
        line_id: int | None,
        reason: str | None = PAID,
        day: float | None = 0,
        employer="x",
        **fields,
    ) -> int:
        values = dict(
            student_term_line_item_id=line_id, payment_reason=reason, created_at=day
        )
        return self.add(
            "payment_decisions",
            **values | {"supporting_information": payload("E", employer)} | fields,
        )

    def term_line(
        self,
        student_id,
        commits=(10,),
        reason=PAID,
        state="Committed",
        employer="x",
        **fields,
    ) -> int:
        """Add a term-system line item and its payment decision, both created on day 0."""
        decision_id = self.decision(
            len(self._tables["student_term_line_items"]) + 1, reason, employer=employer
        )
        values = dict(current_state_name=state, current_payment_decision_id=decision_id)
        line_id = self.add(
            "student_term_line_items", **_student_fields(student_id) | values | fields
        )
        for day in commits:
            self.state(line_id, "Committed", day)
        return line_id

    def invoice(self, day: float | None = 10, state: str = "COMMITTED") -> int:
        return self.add("invoices", state=state, updated_at=day)

    def charge(self, student_id, invoice: int, cost=100, funded=100, **fields) -> int:
        """Add an invoice charge with its own parent student line item, created on day 0."""
        line_id = self.add(
            "student_line_items",
            **_student_fields(student_id) | {"invoice_id": invoice} | fields,
        )
        values = dict(
            student_line_item_id=line_id, cost_cents=cost, funded_cents=funded
        )
        return self.add(
            "term_line_items", **_student_fields(student_id) | values | fields
        )

    def legacy_line(
        self, student_id, day: float | None = 10, cost=100, funded=100, **fields
    ) -> None:
        values = dict(
            benefit_locked_on=day, net_ta_cents=cost, employer_payment_obligation=funded
        )
        self.add("legacy_line_items", **_student_fields(student_id) | values | fields)

    def override(
        self,
        student_id,
        day: float | None = 11,
        eligible: bool | None = False,
        **fields,
    ) -> int:
        values = dict(
            actor_id=1,
            reason="other",
            tuition_eligible=eligible,
            created_at=day,
            updated_at=day,
        )
        return self.add(
            "tuition_eligibility_overrides",
            **_student_fields(student_id) | values | fields,
        )

    def flag(
        self, student_id, day: float | None = 11, cents: int | None = 100, **fields
    ) -> int:
        return self.add(
            "payor_control_flags",
            **_student_fields(student_id)
            | dict(created_at=day, approved_amount=cents)
            | fields,
        )

    def permit(self, *keys: str | None) -> None:
        for key in keys:
            self.add("permitted_keys", permitted_key=key)

    def run(self, job: Callable, columns: str = "*", **options) -> Counter:
        """Run a job and return its rows as a multiset, with timestamps as day offsets and floats rounded."""
        source_dir = write_tables(
            self._folder / str(len(list(self._folder.iterdir()))), **self._tables
        )
        result_rows = (
            job(self._spark, source_dir, **options)
            .select(columns.split())
            .toArrow()
            .to_pylist()
        )
        return Counter(
            tuple(map(_normalize_value, row.values())) for row in result_rows
        )


def _student_fields(student_id: str | None) -> dict:
    id_fields = dict(
        partner_student_id=student_id,
        student_external_id=student_id,
        member_uuid=student_id and f"m{student_id}",
    )
    return dict(term_code="T", academic_partner_id=1, created_at=0) | id_fields


def _normalize_value(value):
    if isinstance(value, datetime):
        value = (value - at()) / timedelta(days=1)
    return round(value, 6) if isinstance(value, float) else value
