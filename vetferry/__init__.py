"""Migrate, validate and publish the billing exports of veterinary clinics with PySpark."""

from vetferry.model import Batch
from vetferry.plans.migration import Migration, Source
from vetferry.plans.run import RunReport, run_migration
from vetferry.sinks.store import TargetStore
from vetferry.sources.exports import Exports

__all__ = [
    "Batch",
    "Exports",
    "Migration",
    "RunReport",
    "Source",
    "TargetStore",
    "run_migration",
]
