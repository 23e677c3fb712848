"""Deployment connections, credentials and paths from ``SKYLEDGER_*`` environment variables."""

import json
import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import SparkSession

from skyledger.functions.times import ZONE_OFFSET
from skyledger.plans.batch import BatchSettings
from skyledger.schemas import WEATHER_RECORD_SCHEMA
from skyledger.sources.connector import CatalogStore, ConnectorStore
from skyledger.sources.jdbc import JdbcStore
from skyledger.sources.parquet import ParquetStore, ParquetTable, by_day
from skyledger.sources.tables import TableStore
from skyledger.sources.topics import FolderTopic, KafkaTopic, Topic
from skyledger.streaming.running import DEFAULT_INTERVAL, StreamOptions

ENV_PREFIX = "SKYLEDGER_"


class SettingsError(ValueError):
    """Raised when a setting is missing or invalid."""


@dataclass(frozen=True)
class Settings:
    """Settings are resolved lazily, so a job only requires the variables it uses."""

    spark: SparkSession
    variables: Mapping[str, str] = field(repr=False)

    def text(self, name: str, default: str | None = None) -> str:
        value = self.variables.get(ENV_PREFIX + name) or default
        if value is None:
            raise SettingsError(f"{ENV_PREFIX}{name} is not set")
        return value

    def store(self, name: str) -> TableStore:
        """Build a store from a JDBC URL, ``connector:<format>``, ``catalog:<namespace>`` or path.

        ``<name>_OPTIONS`` holds credentials and other options as a JSON object.
        """
        uri = self.text(name)
        if uri.startswith("jdbc:"):
            connections = int(
                self.text(f"{name}_CONNECTIONS", str(JdbcStore.connections))
            )
            return JdbcStore(self.spark, uri, self._options(name), connections)
        scheme, _, target = uri.partition(":")
        if scheme not in ("connector", "catalog"):
            return ParquetStore(self.spark, uri)
        marker_dir = self.state_folder(f"{name.lower()}_receipts")
        if scheme == "catalog":
            return CatalogStore(self.spark, target, marker_dir)
        return ConnectorStore(self.spark, target, marker_dir, self._options(name))

    def topic(self) -> Topic:
        """Build the topic from a ``kafka://<servers>/<topic>`` URI or a directory path."""
        uri = self.text("TOPIC")
        if not uri.startswith("kafka://"):
            return FolderTopic(self.spark, uri)
        servers, _, name = uri.removeprefix("kafka://").partition("/")
        if not (servers and name):
            raise SettingsError(
                f"{ENV_PREFIX}TOPIC must look like kafka://host:9092/name"
            )
        return KafkaTopic(self.spark, servers, name, self._options("TOPIC"))

    def history(self) -> ParquetTable:
        """Return the weather history table, partitioned by day."""
        path = f"{self.text('HISTORY_DIR')}/records"
        return ParquetTable(
            self.spark, path, WEATHER_RECORD_SCHEMA, by_day("loaded_time")
        )

    def view_folder(self, name: str) -> str:
        return f"{self.text('VIEW_DIR')}/{name}"

    def state_folder(self, job: str) -> str:
        return f"{self.text('STATE_DIR')}/{job}"

    def stream(
        self, job: str, default_interval: str = DEFAULT_INTERVAL
    ) -> StreamOptions:
        """Build stream options. The trigger interval ``once`` processes available data and stops."""
        interval = self.text("TRIGGER_INTERVAL", default_interval)
        start_position = self.text("START_POSITION", "latest")
        if start_position not in ("earliest", "latest"):
            raise SettingsError(
                f"{ENV_PREFIX}START_POSITION must be earliest or latest"
            )
        checkpoint = self.state_folder(job)
        return StreamOptions(
            checkpoint, None if interval == "once" else interval, start_position
        )

    def zone_offset(self) -> timedelta:
        if not (text := self.text("ZONE_OFFSET", "")):
            return ZONE_OFFSET
        if not (match := re.fullmatch(r"([+-])(\d\d):(\d\d)", text)):
            raise SettingsError(f"{ENV_PREFIX}ZONE_OFFSET must look like +05:30")
        sign, hours, minutes = match.groups()
        return timedelta(hours=int(sign + hours), minutes=int(sign + minutes))

    def batch(self) -> BatchSettings:
        return BatchSettings(
            self.store("RELATIONAL"),
            self.store("WAREHOUSE"),
            self.text("LANDING_DIR"),
            self.text("ARCHIVE_DIR"),
            self.state_folder("batch"),
            self.zone_offset(),
        )

    def _options(self, name: str) -> dict[str, str]:
        try:
            options = dict(json.loads(self.text(f"{name}_OPTIONS", "{}")))
        except (TypeError, ValueError):
            # The value may contain a password, so omit it from the error message and traceback.
            raise SettingsError(
                f"{ENV_PREFIX}{name}_OPTIONS must be a JSON object"
            ) from None
        return {key: str(value) for key, value in options.items()}
