"""Spark lakehouse that builds validated layers and fee-impact reports from monthly taxi trip files."""

from faremill.settings import Settings
from faremill.sources.lakehouse import Lakehouse

__all__ = ["Lakehouse", "Settings"]
