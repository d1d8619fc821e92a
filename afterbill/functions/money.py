"""Column expressions for monetary amounts and derived payment reasons."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Payment reason values exactly as they appear in the billing systems.
FULL_PAYMENT = "Full Payment Facilitated"
ANNUAL_CAP = "Hit Annual TA Cap"
INELIGIBLE = "Ineligible"
REQUIREMENT_NOT_MET = "Did Not Meet Corporate Requirement(s)"
FUNDING_CAP = "Hit funding cap"
OTHER_STATUS = "Other Payment Status"

PAID_REASONS = (FULL_PAYMENT, ANNUAL_CAP, FUNDING_CAP)
REFUSED_REASONS = (INELIGIBLE, REQUIREMENT_NOT_MET)


def cents_to_units(column: str) -> Column:
    """Convert cents to currency units as an exact ``decimal(18, 2)``."""
    return F.expr(f"CAST({column} * 0.01BD AS decimal(18, 2))")


def derived_payment_reason(cost_col: str, funded_col: str) -> Column:
    """Derive the payment reason (fully, partially or not funded) for a line that stores only amounts."""
    return F.expr(f"""CASE WHEN {cost_col} = {funded_col} THEN '{FULL_PAYMENT}'
                 WHEN {funded_col} > 0 THEN '{FUNDING_CAP}'
                 ELSE '{OTHER_STATUS}' END""")
