"""Audited data loads on Spark, and analytics over the Spark tasks that ran them.

This module exports the public API for defining loads. Metrics, reports and streaming jobs live in subpackages.
"""

from loadtally.ingest.audit import AuditTrail
from loadtally.ingest.deliveries import DailyDeliveries
from loadtally.ingest.evolving import EvolvingTable
from loadtally.ingest.history import record_history
from loadtally.ingest.job import configured_load
from loadtally.ingest.json_feed import JsonField, JsonLanding
from loadtally.ingest.load import Hooks, Load, LoadReport, run_all
from loadtally.ingest.measured import measuring, run_measured
from loadtally.ingest.profile import run_profiled
from loadtally.ingest.quality import GatedSink, Rule
from loadtally.ingest.upsert import UpsertTable
from loadtally.ingest.verify import verify_load
from loadtally.metrics.registry import MetricsRegistry
from loadtally.sources.readers import LiteralSource, PathSource, TextSource
from loadtally.sources.stored import BatchTable
from loadtally.sources.writers import ConsoleSink, PathSink
from loadtally.streaming.landing import StreamIngest

__version__ = "0.1.0"

__all__ = [
    "AuditTrail",
    "BatchTable",
    "ConsoleSink",
    "DailyDeliveries",
    "EvolvingTable",
    "GatedSink",
    "Hooks",
    "JsonField",
    "JsonLanding",
    "LiteralSource",
    "Load",
    "LoadReport",
    "MetricsRegistry",
    "PathSink",
    "PathSource",
    "Rule",
    "StreamIngest",
    "TextSource",
    "UpsertTable",
    "configured_load",
    "measuring",
    "record_history",
    "run_all",
    "run_measured",
    "run_profiled",
    "verify_load",
]
