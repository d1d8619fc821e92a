"""Builders for small source tables used in tests. All names, ids and texts are synthetic."""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from afterbill.sources.schemas import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(days: float = 0, **kwargs: float) -> datetime:
    """Return the timestamp at the given offset from 2024-01-01 00:00 UTC."""
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(days=days, **kwargs)


def _to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows,
        pa.schema(
            {
                column: _ARROW_TYPES[dtype]
                for column, dtype in SCHEMAS[table_name].items()
            }
        ),
    )


def append_file(data_dir: Path | str, table_name: str, rows: list[dict]) -> Path:
    """Append a Parquet file to a table and return the file's path. Missing columns default to null."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_path = table_dir / f"{len(list(table_dir.iterdir())):04d}.parquet"
    pq.write_table(_to_arrow_table(table_name, rows), file_path)
    return file_path


def write_tables(data_dir: Path, **rows_by_table: list[dict]) -> str:
    """Write all source tables, empty unless rows are given, and return the directory path."""
    for table_name in SCHEMAS:
        append_file(data_dir, table_name, rows_by_table.get(table_name, []))
    return str(data_dir)


def payload(employee_id, employer_id) -> str:
    """Build the JSON payload of a payment decision."""
    return json.dumps({"user": {"employeeId": employee_id, "employerId": employer_id}})


def generate_edge_case_rows(seed: int) -> dict[str, list[dict]]:
    """Generate random low-cardinality tables with many ties, duplicates, nulls, dangling foreign keys and hot keys."""
    rng = random.Random(seed)

    def nullable_choice(*values):
        return None if rng.random() < 0.06 else rng.choice(values)

    def skewed_choice(values):
        return values[0] if rng.random() < 1 / 3 else nullable_choice(*values)

    def random_timestamp():
        day = rng.choice(
            [-400, -31, -1, 0, 0, 1, 2, 30, 31, 60, 91, 92, 182, 200, 274, 365, 366]
        )
        return nullable_choice(
            at(
                day,
                microseconds=rng.choice(
                    [-1, 0, 0, 0, 1, 1_500_000, 1_800_000_000, 3_600_000_001]
                ),
            )
        )

    def id_range(count):
        return range(1, count + 1)

    def random_term_code():
        return skewed_choice(
            ["T1", "T2", "T3", "T4", "t1", " T2", "a_b", "a", "", "T5", "T6"]
        )

    def random_student_id():
        return skewed_choice(
            [
                "S1",
                "s1",
                "S1 ",
                "S12",
                "S21",
                "c",
                "b_c",
                "",
                "É1",
                "é1",
                "😀1",
                *map(str, range(100, 999, 37)),
            ]
        )

    def random_member_uuid():
        return skewed_choice(
            [
                "m1",
                "M1",
                " m1",
                "",
                "ém",
                "Ém",
                *(f"m{number}" for number in range(2, 90)),
            ]
        )

    def random_school_id():
        return skewed_choice([1, 2, 3, 4, 5, 99])

    def random_cents():
        return nullable_choice(
            0, 1, -250_000, 125_000, 300_000, 300_000, 525_000, 1_200_000
        )

    def random_text():
        case_url = "https://cases.example.invalid/case/C000000000{}/view".format
        return nullable_choice(
            "",
            " a ",
            'say "x",\r\nor\\',
            "\ttab\n",
            case_url(1),
            case_url(1) + case_url(1),
            f"{case_url(2)}\n{case_url(3)}",
            case_url(44),
        )

    def random_state():
        return nullable_choice(
            "Committed",
            "Committed",
            "Committed",
            "Created",
            "On Hold",
            "Approved",
            "Reopened",
            "Cancelled",
            "committed",
        )

    def random_payload():
        valid_payloads = [
            payload("E1", "u4"),
            payload("E1", "u4"),
            payload(7, "u5"),
            payload('E"2', '"u5"'),
            payload(None, "u3"),
        ]
        # These payloads are intentionally truncated or structurally invalid.
        malformed_payloads = [
            "",
            "[]",
            "{}",
            payload("E1", "u4")[:-1],
            payload("E1", "u4") + "x",
            '{"user": 1, "a": {"b.c": [], "b": {"c": []}}}',
        ]
        return nullable_choice(
            *valid_payloads * 4,
            payload("E3", "U4"),
            payload("E3", None),
            *malformed_payloads,
        )

    reasons = [
        "Full Payment Facilitated",
        "Hit Annual TA Cap",
        "Ineligible",
        "Did Not Meet Corporate Requirement(s)",
        "ineligible",
    ]
    state_rows = [
        dict(
            id=n,
            student_term_line_item_id=skewed_choice(id_range(125)),
            name=random_state(),
            set_on=random_timestamp(),
            synced_at=random_timestamp() or at(3),
        )
        for n in id_range(600)
    ]
    state_rows += rng.choices(state_rows, k=80) + state_rows[:1] * 40
    rng.shuffle(state_rows)
    legacy_rows = [
        dict(
            term_code=random_term_code(),
            partner_student_id=random_student_id(),
            member_uuid=random_member_uuid(),
            benefit_locked_on=random_timestamp(),
            net_ta_cents=random_cents(),
            employer_payment_obligation=random_cents(),
        )
        for _ in id_range(60)
    ]
    rows_by_table = {
        "partners": [
            dict(
                id=n,
                uuid=f"u{n}",
                kind="academic",
                name=nullable_choice("A, B", 'C "D"/É', ""),
            )
            for n in id_range(5)
        ],
        "staff_users": [
            dict(id=n, last_name=nullable_choice("Doe", "O'Roe")) for n in id_range(8)
        ],
        "student_term_line_items": [
            dict(
                id=n,
                term_code="T1" if n == 1 else random_term_code(),
                partner_student_id="S1" if n == 1 else random_student_id(),
                member_uuid=random_member_uuid(),
                academic_partner_id=random_school_id(),
                current_state_name=skewed_choice(["Committed", random_state()]),
                current_payment_decision_id=nullable_choice(*id_range(210)),
                created_at=random_timestamp(),
            )
            for n in id_range(120)
        ],
        "line_item_states": state_rows,
        "payment_decisions": [
            dict(
                id=n,
                student_term_line_item_id=skewed_choice(id_range(125)),
                payment_reason=nullable_choice(*reasons),
                supporting_information=random_payload(),
                created_at=random_timestamp(),
            )
            for n in id_range(200)
        ],
        "invoices": [
            dict(
                id=n,
                state=nullable_choice("COMMITTED", "COMMITTED", "Committed"),
                updated_at=random_timestamp(),
            )
            for n in id_range(12)
        ],
        "student_line_items": [
            dict(
                id=n,
                invoice_id=skewed_choice(id_range(13)),
                student_external_id=random_student_id(),
                member_uuid=random_member_uuid(),
                academic_partner_id=random_school_id(),
                created_at=random_timestamp(),
            )
            for n in id_range(50)
        ],
        "term_line_items": [
            dict(
                id=n,
                student_line_item_id=nullable_choice(*id_range(52)),
                term_code=random_term_code(),
                cost_cents=random_cents(),
                funded_cents=random_cents(),
            )
            for n in id_range(110)
        ],
        "legacy_line_items": legacy_rows + legacy_rows[:6],
        "tuition_eligibility_overrides": [
            dict(
                id=n,
                term_code=random_term_code(),
                student_external_id=random_student_id(),
                academic_partner_id=random_school_id(),
                actor_id=skewed_choice(id_range(9)),
                reason=nullable_choice(
                    "mp3override", "mp3override", "MP3OVERRIDE", "other ", ""
                ),
                tuition_eligible=nullable_choice(True, False),
                comment=random_text(),
                created_at=random_timestamp(),
                updated_at=random_timestamp(),
            )
            for n in id_range(500)
        ],
        "payor_control_flags": [
            dict(
                id=n,
                term_code=random_term_code(),
                member_uuid=random_member_uuid(),
                academic_partner_id=random_school_id(),
                approved_amount=random_cents(),
                description=random_text(),
                created_at=random_timestamp(),
                deleted_at=nullable_choice(None, None, random_timestamp()),
            )
            for n in id_range(400)
        ],
        "permitted_keys": [
            dict(permitted_key=key)
            for key in ["T2_S1", "T2_S1", "a_b_c", "T1_S12 ", "T1_100", "x", "", None]
        ],
    }
    for table_name in ("tuition_eligibility_overrides", "payor_control_flags"):
        rows_by_table[table_name] += [
            row | {"id": 1000 + n}
            for n, row in enumerate(
                rows_by_table[table_name][:8] + rows_by_table[table_name][:2]
            )
        ]
    return rows_by_table
