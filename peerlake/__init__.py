"""Loading, auditing and analytics for peer-reviewed learning programmes, on PySpark."""

from peerlake.session import build_session
from peerlake.sources.folders import read_tables
from peerlake.sources.tables import Tables
from peerlake.sources.warehouse import Warehouse

__all__ = ["Tables", "Warehouse", "build_session", "read_tables"]
