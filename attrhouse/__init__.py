"""A Spark attribute warehouse that loads wide client feeds into dated EAV fact tables."""

from attrhouse.plans.incremental import load_new_deliveries
from attrhouse.plans.refresh import build_warehouse
from attrhouse.session import start_session
from attrhouse.sources.registry import Feed, Source, SourceError
from attrhouse.sources.warehouse import Warehouse

__all__ = [
    "Feed",
    "Source",
    "SourceError",
    "Warehouse",
    "build_warehouse",
    "load_new_deliveries",
    "start_session",
]
