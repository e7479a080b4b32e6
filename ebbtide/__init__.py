"""Ebbtide: data retention for related tables, on Apache Spark."""

from ebbtide.jobs.maintenance import run_maintenance
from ebbtide.jobs.purge import resume_purge, run_purge
from ebbtide.jobs.reclaim import reclaim
from ebbtide.operators.cascade import Cascade
from ebbtide.plans.policy import Link, LinkKind, Policy, PolicyError, Table
from ebbtide.plans.presets import CORE_POLICY, PAYMENTS_POLICY
from ebbtide.plans.purge_plan import plan_purge
from ebbtide.plans.settings import Mode, PurgeSettings, SettingsError
from ebbtide.session import build_session
from ebbtide.sources.catalog import CatalogWarehouse
from ebbtide.sources.tables import CatalogTables, FolderTables
from ebbtide.sources.warehouse import Warehouse

__all__ = [
    "CORE_POLICY",
    "PAYMENTS_POLICY",
    "Cascade",
    "CatalogTables",
    "CatalogWarehouse",
    "FolderTables",
    "Link",
    "LinkKind",
    "Mode",
    "Policy",
    "PolicyError",
    "PurgeSettings",
    "SettingsError",
    "Table",
    "Warehouse",
    "build_session",
    "plan_purge",
    "reclaim",
    "resume_purge",
    "run_maintenance",
    "run_purge",
]
