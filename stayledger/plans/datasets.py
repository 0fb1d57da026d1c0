"""Derived tables shared across jobs."""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger.functions.addresses import has_coordinates
from stayledger.operators import hosts, pages, permits, registry, sales, shapes
from stayledger.session import checkpointed, ensure_parallelism
from stayledger.sources.inputs import Source, read_input


class Datasets:
    """Lazily built DataFrames over one source. Only the input tables a job uses need to exist."""

    def __init__(self, spark: SparkSession, source: Source) -> None:
        self.spark = spark
        self.source = source
        self._inputs: dict[str, DataFrame] = {}

    def raw(self, table: str) -> DataFrame:
        """Return a raw input table, memoized so that its files are listed only once."""
        if table not in self._inputs:
            self._inputs[table] = read_input(self.spark, self.source, table)
        return self._inputs[table]

    @cached_property
    def stored(self) -> DataFrame:
        """The stored listings: the registry as last saved, one typed row per listing."""
        return registry.load_listings(self.raw("registry_rows"))

    @cached_property
    def located(self) -> DataFrame:
        """The stored listings that have both coordinates."""
        return self.stored.filter(has_coordinates())

    @cached_property
    def deliveries(self) -> DataFrame:
        """The parsed and validated search pages, including duplicate deliveries."""
        return pages.parse_pages(ensure_parallelism(self.raw("search_pages")))

    @cached_property
    def pages(self) -> DataFrame:
        """The parsed search pages, deduplicated."""
        return pages.deduplicate_pages(self.deliveries)

    @cached_property
    def sightings(self) -> DataFrame:
        """The sightings, with duplicates: safe for first, last and distinct, but not for counts."""
        return pages.sightings(self.deliveries)

    @cached_property
    def run_dates(self) -> list[date]:
        """The sorted dates of all runs with at least one page, valid or not."""
        runs = self.raw("search_pages").select("run_date").distinct()
        return sorted(run.run_date for run in runs.collect())

    def snapshots(self, *columns: str) -> DataFrame:
        """Return one row per run and listing, with `columns` from the run's latest sighting."""
        return pages.snapshots(self.sightings, *columns).drop("n_sightings")

    @cached_property
    def merged(self) -> DataFrame:
        """The stored listings with each listing's latest sighting upserted."""
        return registry.upsert_sightings(
            self.stored, pages.latest_sightings(self.sightings)
        )

    @cached_property
    def details(self) -> DataFrame:
        """The parsed host lookup responses."""
        return hosts.parse_details(self.raw("detail_pages"))

    @cached_property
    def hosted(self) -> DataFrame:
        """The stored listings with missing hosts backfilled from the lookups."""
        return hosts.backfill_hosts(self.stored, hosts.get_latest_hosts(self.details))

    @cached_property
    def sales(self) -> DataFrame:
        """The recorded deeds with parsed sale dates."""
        return sales.parse_sales(self.raw("parcel_sales"))

    @cached_property
    def street_features(self) -> DataFrame:
        """All street layer features, with any validation error in `problem`."""
        column_defaults = {"first_feature": F.lit(None).cast("int")}
        layers = read_input(self.spark, self.source, "street_layers", column_defaults)
        return shapes.parse_street_layers(layers)

    @cached_property
    def streets(self) -> DataFrame:
        """The valid street features."""
        return shapes.streets(self.street_features)

    def with_status(self, listings: DataFrame, permit_year: int) -> DataFrame:
        """Add each listing's permit status for `permit_year`."""
        permitted = permits.get_permitted_addresses(self.raw("permits"), permit_year)
        return permits.with_permit_status(listings, permitted)

    def boundaries(self, layer: str | None = None) -> DataFrame:
        """Return the valid boundaries of `layer`, or of all layers, parsed once and checkpointed."""
        rows = self.raw("boundaries")
        if layer:
            rows = rows.filter(F.col("layer") == layer)
        return checkpointed(shapes.get_valid_boundaries(shapes.parse_boundaries(rows)))
