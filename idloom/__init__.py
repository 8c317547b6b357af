"""Reconcile external ID feeds with a registry and keep its links up to date using Spark."""

from idloom.errors import LoadError
from idloom.settings import CatalogSearch, LoadSettings, ReportWording

__all__ = ["CatalogSearch", "LoadError", "LoadSettings", "ReportWording"]
