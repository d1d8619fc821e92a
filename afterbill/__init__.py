"""Audit tuition billing for eligibility overrides and control flags entered after billing."""

from afterbill.plans.audit.rules import LatenessRule
from afterbill.sources.schemas import SchemaError
from afterbill.sources.tables import Tables
from afterbill.storage.journal import Journal

__all__ = ["Journal", "LatenessRule", "SchemaError", "Tables"]
