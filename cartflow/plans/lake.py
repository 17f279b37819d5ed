"""Table layout of one lake: bronze, silver, gold, quality and exports."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from cartflow.session import run_dir


@dataclass(frozen=True)
class Lake:
    """Paths of the layer tables under one root folder."""

    root: str
    # An existing bronze table to read instead of ``<root>/bronze_orders``.
    bronze_source: str | None = None

    def path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    @property
    def bronze(self) -> str:
        return self.bronze_source or self.path("bronze_orders")

    @property
    def topic(self) -> str:
        """Record folder that stands in for the event topic."""
        return self.path("topic")

    @property
    def silver(self) -> str:
        return self.path("silver_orders")

    @property
    def live_silver(self) -> str:
        """Streaming silver, whose layout differs from that of ``silver``."""
        return self.path("live", "silver_orders")

    @property
    def rejects(self) -> str:
        return self.path("silver_rejects")

    @property
    def product_metrics(self) -> str:
        return self.path("gold", "product_metrics")

    @property
    def customer_metrics(self) -> str:
        return self.path("gold", "customer_metrics")

    @property
    def hourly_metrics(self) -> str:
        return self.path("gold", "hourly_metrics")

    @property
    def gold_changes(self) -> str:
        """The gold rows that the latest incremental run changed."""
        return self.path("gold", "latest_changes")

    @property
    def quality(self) -> str:
        return self.path("quality", "pipeline_metrics")

    @property
    def quality_log(self) -> str:
        """Quality rows of all runs, while ``quality`` holds those of the latest."""
        return self.path("quality", "run_log")

    @property
    def bronze_counts(self) -> str:
        """Rows and missing ids of each batch of bronze that quality has counted."""
        return self.path("quality", "bronze_counts")

    @property
    def bronze_days(self) -> str:
        """Closed days of bronze in large files."""
        return self.path("bronze_days")

    @property
    def alerts(self) -> str:
        return self.path("quality", "latest_alert")

    @property
    def exports(self) -> str:
        return self.path("exports")

    @property
    def quarantine(self) -> str:
        return self.path("quarantine", "unparsed_messages")

    def checkpoint(self, name: str) -> str:
        return self.path("checkpoints", name)

    def gold_paths(self) -> dict[str, str]:
        return {
            "product_metrics": self.product_metrics,
            "customer_metrics": self.customer_metrics,
            "hourly_metrics": self.hourly_metrics,
        }


def fresh_lake(spark: SparkSession, job: str, bronze_source: str | None = None) -> Lake:
    """A lake in a new folder of the shared folder, for one run of ``job``."""
    return Lake(run_dir(spark, job), bronze_source)
