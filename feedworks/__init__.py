"""Metadata-driven loading of vendor feeds on Spark: raw files to bronze, silver and gold."""

from feedworks.config.control import FeedConfig
from feedworks.config.mapping import EntityMapping
from feedworks.environment import Environment
from feedworks.operators.lineage import Run
from feedworks.operators.standardize import Treatment, standardize
from feedworks.plans.entities import RunOptions
from feedworks.plans.scheduled import run_schedule
from feedworks.plans.standardize import (
    load_by_entity,
    load_source,
    standardize_all,
    standardize_source,
)
from feedworks.sources.database import DatabaseTable
from feedworks.sources.files import FileStore
from feedworks.warehouse.layout import Warehouse

__all__ = [
    "DatabaseTable",
    "EntityMapping",
    "Environment",
    "FeedConfig",
    "FileStore",
    "Run",
    "RunOptions",
    "Treatment",
    "Warehouse",
    "load_by_entity",
    "load_source",
    "run_schedule",
    "standardize",
    "standardize_all",
    "standardize_source",
]
