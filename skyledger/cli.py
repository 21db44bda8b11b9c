"""Ingest, clean, monitor and forecast weather readings on Spark.

A TABLE is a Parquet folder, daily:FOLDER for a table partitioned by day, catalog:NAMESPACE.NAME,
or store:NAME for an external SQL store. A TOPIC is a folder or kafka:NAME. Connection options for
the SQL store and Kafka are read from the "store" and "kafka" keys of the --connections JSON file.
"""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skyledger import schemas
from skyledger.forecasting.models import FOREST_MAX_DEPTH, load_model
from skyledger.forecasting.registry import ModelRegistry, retrain_and_promote
from skyledger.forecasting.training import (
    forecast_next,
    monitor_by_hour,
    train_and_evaluate,
)
from skyledger.jobs.cleaning import rebuild_cleaned
from skyledger.jobs.compaction import compact
from skyledger.jobs.cycle import run_cycle
from skyledger.jobs.fetch import fetch_current
from skyledger.jobs.incremental import correct_names, merge_readings
from skyledger.jobs.ingest import replay_missing
from skyledger.jobs.layers import set_up_layers
from skyledger.jobs.quarantine import reprocess_quarantine
from skyledger.operators.cleaning import loaded_before
from skyledger.operators.features import label_cleaned
from skyledger.operators.splits import Split, SplitRule
from skyledger.plans.catalogue import discover_plans
from skyledger.reports.delivery import consumer_lag
from skyledger.session import build_session
from skyledger.sources.commits import LOADER_GROUP
from skyledger.sources.console import print_rows
from skyledger.sources.external import ExternalTable
from skyledger.sources.partitioned import PartitionedTable
from skyledger.sources.scratch import scratch_scope
from skyledger.sources.state import LoaderState
from skyledger.sources.tables import CatalogTable, ParquetTable, Table
from skyledger.sources.topics import ParquetTopic, KafkaTopic, Topic
from skyledger.sources.updatable import MergeOnReadTable
from skyledger.sources.weather_service import WeatherService
from skyledger.streaming import consumer, loaders
from skyledger.streaming.aggregates import LiveConditions, TopicAudit
from skyledger.streaming.baseline_error import BaselineError
from skyledger.streaming.cleaned import LiveCleaned
from skyledger.streaming.health import IngestHealth
from skyledger.streaming.sliding import SlidingSummary
from skyledger.streaming.wet_spells import WetSpells

log = logging.getLogger(__name__)

VIEWS = {
    "audit": TopicAudit,
    "baseline-error": BaselineError,
    "cleaned": LiveCleaned,
    "conditions": LiveConditions,
    "health": IngestHealth,
    "sliding-summary": SlidingSummary,
    "wet-spells": WetSpells,
}

OPTIONS = {
    "cleaned": {"metavar": "TABLE", "help": "the cleaned table"},
    "data": {"metavar": "FOLDER", "help": "a folder of recorded tables"},
    "depth": {
        "type": int,
        "help": "how deep the trees may grow (default: %(default)s)",
    },
    "group": {"help": "the consumer group (default: %(default)s)"},
    "interval": {"help": "keep running, with a batch this often, such as '1 minute'"},
    "location": {"metavar": "FOLDER", "help": "where new namespaces keep their tables"},
    "locations": {"metavar": "TABLE", "help": "the cities with their coordinates"},
    "model": {"metavar": "FOLDER", "help": "the saved model"},
    "names": {"metavar": "FOLDER", "help": "Parquet rows of city and correct_city"},
    "output": {
        "metavar": "FOLDER",
        "help": "write Parquet here instead of printing JSON lines",
    },
    "plan": {
        "metavar": "NAME",
        "choices": discover_plans(),
        "help": "one of: %(choices)s",
    },
    "raw": {"metavar": "TABLE", "help": "the raw table"},
    "registry": {"metavar": "FOLDER", "help": "the saved model versions"},
    "reset": {
        "action": "store_true",
        "help": "restart where the position is no longer retained",
    },
    "responses": {
        "metavar": "FOLDER",
        "help": "the stored answers of the weather service",
    },
    "since": {"metavar": "TIME", "help": "a UTC time, such as '2024-03-31 00:00'"},
    "split": {
        "choices": [rule.name.lower() for rule in SplitRule],
        "help": "what to hold out",
    },
    "state": {"metavar": "FOLDER", "help": "saved positions and quarantines"},
    "strict": {
        "action": "store_true",
        "help": "stop each partition at its first bad message",
    },
    "topic": {"metavar": "TOPIC", "help": "the topic of readings"},
    "url": {"help": "the address of the weather service"},
    "view": {"choices": VIEWS, "help": "the view to keep current"},
}


@dataclass(frozen=True)
class Commands:
    """CLI subcommands, one per public method. Parameter names are keys of ``OPTIONS``."""

    spark: SparkSession
    connections: dict = field(repr=False)

    def setup(self, location: str | None = None) -> None:
        """Create the raw and cleaned namespaces and the raw table if they do not exist."""
        set_up_layers(self.spark, location=location)

    def fetch(self, locations: str, url: str, responses: str) -> None:
        """Fetch the current weather for every location and store the API responses."""
        locations_df = self._table(locations, schemas.LOCATION).read()
        if num_failed := fetch_current(
            locations_df, WeatherService(url), self._responses(responses)
        ):
            raise SystemExit(f"{num_failed} locations gave no usable answer")

    def ingest(self, responses: str, raw: str, state: str) -> None:
        """Append the responses stored since the last run to the raw table, bypassing the topic."""
        loaders.load_new_responses(
            self._responses(responses), self._raw(raw), LoaderState(self.spark, state)
        )

    def publish(self, responses: str, topic: str, state: str) -> None:
        """Publish the responses stored since the last run to the topic."""
        loader_state = LoaderState(self.spark, state)
        loaders.publish_new_responses(
            self._responses(responses), self._topic(topic), loader_state
        )

    def consume(
        self,
        topic: str,
        raw: str,
        state: str,
        group: str = LOADER_GROUP,
        strict: bool = False,
        reset: bool = False,
    ) -> None:
        """Consume the topic into the raw table, starting at the group's committed offsets."""
        source = self._topic(topic)
        loader_state = LoaderState(self.spark, state)
        if reset:
            consumer.reset_out_of_range_offsets(source, loader_state.commits, group)
        if not strict:
            consumer.consume(source, self._raw(raw), loader_state, group)
        elif blocked_partitions := consumer.consume_strictly(
            source, self._raw(raw), loader_state, group
        ):
            raise SystemExit(
                f"partitions held up by a bad message: {sorted(blocked_partitions)}"
            )

    def lag(self, topic: str, state: str, output: str | None = None) -> None:
        """Show the lag of each consumer group per partition."""
        commits_df = LoaderState(self.spark, state).commits.read()
        _write_or_print(consumer_lag(self._topic(topic).read(), commits_df), output)

    def repair(self, raw: str, state: str) -> None:
        """Reprocess quarantined messages with recoverable format errors into the raw table."""
        reprocess_quarantine(
            LoaderState(self.spark, state).rejected_messages, self._raw(raw)
        )

    def replay(self, topic: str, raw: str, state: str) -> None:
        """Backfill the raw table with any readings from the topic that it is missing."""
        quarantine = LoaderState(self.spark, state).rejected_messages
        replay_missing(self._topic(topic), self._raw(raw), quarantine)

    def tail(
        self,
        topic: str,
        state: str,
        output: str | None = None,
        interval: str | None = None,
    ) -> None:
        """Show the topic's payloads without affecting the loader's offsets."""
        checkpoint = LoaderState(self.spark, state).position("tail")
        loaders.tail(
            self._topic(topic), checkpoint, output, interval
        ).awaitTermination()

    def clean(self, raw: str, cleaned: str) -> None:
        """Rebuild the cleaned table from the raw table."""
        rebuild_cleaned(self._raw(raw), self._cleaned(cleaned))

    def merge(self, raw: str, cleaned: str, since: str) -> None:
        """Incrementally merge recently loaded rows into a cleaned table partitioned by day."""
        table = MergeOnReadTable(
            _require_partitioned_table(self._cleaned(cleaned)), schemas.READING_KEY
        )
        merge_readings(table, self._raw(raw).read().where(~loaded_before(since)))
        log.info("rewrote the days %s", table.fold())

    def correct(self, cleaned: str, names: str) -> None:
        """Correct misspelled city names in a cleaned table partitioned by day."""
        table = MergeOnReadTable(
            _require_partitioned_table(self._cleaned(cleaned)), schemas.READING_KEY
        )
        correct_names(table, self.spark.read.parquet(names))

    def cycle(
        self, responses: str, topic: str, raw: str, cleaned: str, state: str
    ) -> None:
        """Publish, consume and clean, in that order."""
        run_cycle(
            self._responses(responses),
            self._topic(topic),
            self._raw(raw),
            self._cleaned(cleaned),
            LoaderState(self.spark, state),
        )

    def compact(self, raw: str) -> None:
        """Compact the small files of a raw table partitioned by day."""
        compact(_require_partitioned_table(self._raw(raw)))

    def train(
        self,
        cleaned: str,
        model: str,
        split: str = "chronological",
        depth: int = FOREST_MAX_DEPTH,
    ) -> None:
        """Train and save a random forest, and evaluate it against the persistence baseline."""
        _write_or_print(
            train_and_evaluate(
                self._cleaned(cleaned), model, SplitRule[split.upper()], depth
            )
        )

    def retrain(
        self, cleaned: str, registry: str, depth: int = FOREST_MAX_DEPTH
    ) -> None:
        """Retrain the forest and promote it if it beats both the saved model and the baseline."""
        split = Split.of(label_cleaned(self._cleaned(cleaned).read()))
        _write_or_print(
            retrain_and_promote(split, ModelRegistry(self.spark, registry), depth)
        )

    def monitor(
        self, cleaned: str, model: str, since: str, output: str | None = None
    ) -> None:
        """Show for each hour whether a saved model still beats the persistence baseline."""
        _write_or_print(
            monitor_by_hour(load_model(model), self._cleaned(cleaned).read(), since),
            output,
        )

    def forecast(self, cleaned: str, model: str, output: str | None = None) -> None:
        """Predict each city's next temperature with a saved model or a registry's active model."""
        cleaned_df = self._cleaned(cleaned).read()
        registry = ModelRegistry(self.spark, model)
        if registry.versions():
            _write_or_print(registry.forecast(cleaned_df), output)
        else:
            _write_or_print(forecast_next(load_model(model), cleaned_df), output)

    def follow(
        self,
        view: str,
        topic: str,
        state: str,
        interval: str | None = None,
        output: str | None = None,
    ) -> None:
        """Refresh a streaming view from the topic."""
        streaming_view = VIEWS[view](self.spark, f"{state}/views/{view}")
        streaming_view.run(self._topic(topic), interval)
        _write_or_print(streaming_view.read(), output)

    def run(self, plan: str, data: str, output: str | None = None) -> None:
        """Run a predefined plan on a folder of recorded tables."""
        _write_or_print(discover_plans()[plan](self.spark, data), output)

    def _table(self, uri: str, schema: StructType, day: str = "observed_at") -> Table:
        match uri.split(":", maxsplit=1):
            case ["daily", path]:
                return PartitionedTable.by_day(self.spark, path, schema, day)
            case ["catalog", name]:
                return CatalogTable(self.spark, name, schema)
            case ["store", name]:
                options = dict(self.connections["store"])
                connector = options.pop("format", "jdbc")
                return ExternalTable(self.spark, name, schema, options, connector)
        return ParquetTable(self.spark, uri, schema)

    def _raw(self, uri: str) -> Table:
        return self._table(uri, schemas.RAW, day="ingested_at")

    def _cleaned(self, uri: str) -> Table:
        return self._table(uri, schemas.CLEANED)

    def _responses(self, path: str) -> ParquetTable:
        return ParquetTable(self.spark, path, schemas.RESPONSE)

    def _topic(self, uri: str) -> Topic:
        if uri.startswith("kafka:"):
            return KafkaTopic(
                self.spark, uri.removeprefix("kafka:"), self.connections["kafka"]
            )
        return ParquetTopic(self.spark, uri)


def _require_partitioned_table(table: Table) -> PartitionedTable:
    if not isinstance(table, PartitionedTable):
        raise SystemExit("this command needs a table given as daily:FOLDER")
    return table


def _write_or_print(df: DataFrame, output_path: str | None = None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        print_rows(df)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="skyledger",
        description=__doc__,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "--connections", type=Path, metavar="FILE", help="connection options"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, method in vars(Commands).items():
        if not name.startswith("_"):
            _add_command_arguments(
                subparsers.add_parser(name, help=method.__doc__), method
            )
    return parser


def _add_command_arguments(
    subparser: argparse.ArgumentParser, method: Callable
) -> None:
    subparser.description = method.__doc__
    subparser.set_defaults(method=method)
    for name, parameter in list(inspect.signature(method).parameters.items())[1:]:
        required = parameter.default is parameter.empty
        subparser.add_argument(
            f"--{name}", required=required, default=parameter.default, **OPTIONS[name]
        )


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments and run one command, creating a Spark session if none is given."""
    options = vars(_build_parser().parse_args(argv))
    method = options.pop("method")
    connections_file = options.pop("connections")
    connections = json.loads(connections_file.read_text()) if connections_file else {}
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)
    with scratch_scope():
        method(Commands(spark or build_session(), connections), **options)
