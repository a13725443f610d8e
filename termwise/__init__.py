"""Identify the students least likely to re-enrol next term and assign them support tiers, using Spark."""

from termwise.seasons import FALL, SPRING, Season
from termwise.session import build_session
from termwise.sources.tables import Sources
from termwise.sources.workspace import Workspace

__all__ = ["FALL", "SPRING", "Season", "Sources", "Workspace", "build_session"]
