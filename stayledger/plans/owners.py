"""Load parcel ownership records and link listings to their owners and operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger.algorithms.components import connected_components
from stayledger.algorithms.joins import skew_join, with_group_totals
from stayledger.algorithms.spelling import find_single_edit_links
from stayledger.functions.addresses import (
    ADDRESS_KEYS,
    ASSESSOR_ADDRESS_KEYS,
    has_street_address,
    street_key,
)
from stayledger.functions.owners import owner_name
from stayledger.functions.text import (
    blanks_to_nulls,
    composite_key,
    first_word,
    safe_folder_name,
)
from stayledger.operators import parcels
from stayledger.plans.datasets import Datasets
from stayledger.session import checkpointed, ensure_parallelism
from stayledger.sources.inputs import Source
from stayledger.sources.outputs import Output


def parcel_export_ingest(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Ingest the assessor exports, flagging whole parcels and counting them per address.

    Non-blank values are kept as raw strings. Writes `parcels` partitioned by city, overwriting
    only the cities in the source, and returns the full table.
    """
    text_columns = (
        "parcel_number",
        "street_number",
        "street_name",
        "unit",
        "owner_raw",
    )
    records = (
        Datasets(spark, source)
        .raw("parcels")
        .withColumns(blanks_to_nulls(*text_columns))
    )
    records = checkpointed(records.withColumn("is_whole", parcels.is_whole()))
    with_counts = with_group_totals(
        records, ADDRESS_KEYS, F.count_if("is_whole").alias("n_whole_at_address")
    )
    partition_col = safe_folder_name("city").alias("place")
    table = Output(spark, output).partitioned_table("parcels", "place")
    return table.write(
        with_counts.select(*records.columns, "n_whole_at_address", partition_col)
    ).drop("place")


def owner_names(spark: SparkSession, source: Source) -> DataFrame:
    """Turn each parcel's owner text into a comparable name: `DOE, JOHN A, JR` is `John Doe`."""
    records = ensure_parallelism(Datasets(spark, source).raw("parcels"))
    return records.select("record_id", owner_name("owner_raw").alias("owner_name"))


def listing_owners(spark: SparkSession, source: Source) -> DataFrame:
    """Left join each stored listing to every whole parcel at its address."""
    datasets = Datasets(spark, source)
    matched = parcels.join_by_address(
        datasets.stored, parcels.get_whole_parcels(datasets.raw("parcels"))
    )
    return matched.select(
        "listing_id", "record_id", "city", owner_name("owner_raw").alias("owner_name")
    )


def owner_portfolios(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate each rental owner's listings, hosts and share of parcels used as rentals.

    Owners are keyed by normalized name. A listing that matches parcels of two owners counts
    toward both.
    """
    datasets = Datasets(spark, source)
    address_hosts = checkpointed(
        datasets.stored.filter(has_street_address())
        .groupBy("city", "street_number", street_key(), "host_id")
        .agg(F.count("*").alias("n_listings"))
    )
    address_stats = address_hosts.groupBy(*ASSESSOR_ADDRESS_KEYS).agg(
        F.sum("n_listings").alias("n_listings"), F.count("host_id").alias("n_hosts")
    )
    address_owners = parcels.get_address_owners(
        datasets.raw("parcels"), datasets.stored
    )
    holdings = checkpointed(
        skew_join(address_owners, address_stats, ASSESSOR_ADDRESS_KEYS)
    ).dropna()
    owner_stats = holdings.groupBy("owner_name").agg(
        F.sum("n_listings").alias("n_listings"),
        F.sum("n_parcels").alias("n_rental_parcels"),
        F.count_distinct("city").alias("n_cities"),
    )
    return (
        owner_stats.join(
            _count_hosts_per_owner(holdings, address_hosts.dropna()), "owner_name"
        )
        .join(
            parcels.count_parcels_per_owner(datasets.raw("parcels")),
            "owner_name",
            "left",
        )
        .withColumn("rental_share", F.col("n_rental_parcels") / F.col("n_parcels"))
    )


def _count_hosts_per_owner(holdings: DataFrame, address_hosts: DataFrame) -> DataFrame:
    """Count distinct hosts per owner, avoiding an owner-host cross product in large buildings.

    Reuses the precomputed count at each owner's address with the most hosts. Only hosts at the
    other addresses are joined, and an anti join removes those already counted at the top address.
    """
    address = F.struct(*ASSESSOR_ADDRESS_KEYS)
    top_addresses = holdings.groupBy("owner_name").agg(
        F.max_by(address, F.struct("n_hosts", address)).alias("busiest"),
        F.max("n_hosts").alias("n_hosts"),
    )
    owner_addresses = skew_join(
        holdings.select("owner_name", *ASSESSOR_ADDRESS_KEYS),
        top_addresses,
        ["owner_name"],
    )
    other_address_hosts = skew_join(
        owner_addresses.filter(address != F.col("busiest")),
        address_hosts,
        ASSESSOR_ADDRESS_KEYS,
    )
    additional_hosts = skew_join(
        other_address_hosts.select("owner_name", "busiest.*", "host_id").distinct(),
        address_hosts,
        [*ASSESSOR_ADDRESS_KEYS, "host_id"],
        "left_anti",
    )
    counts = top_addresses.select("owner_name", "n_hosts").union(
        additional_hosts.select("owner_name", F.lit(1))
    )
    return counts.groupBy("owner_name").agg(F.sum("n_hosts").alias("n_hosts"))


def owner_hosted_listings(spark: SparkSession, source: Source) -> DataFrame:
    """Classify listings as owner-hosted, company-owned or run by a third party.

    Hosts show only a given name, so a host matches an owner if their names share the first word.
    """
    datasets = Datasets(spark, source)
    owners = checkpointed(
        parcels.get_address_owners(datasets.raw("parcels"), datasets.stored)
    ).dropna()
    address_stats = owners.groupBy(*ASSESSOR_ADDRESS_KEYS).agg(
        F.count("*").alias("n_owners"),
        F.bool_or(F.col("owner_name").endswith(" LLC")).alias("has_company"),
    )
    given_name_counts = owners.groupBy(
        *ASSESSOR_ADDRESS_KEYS, first_word("owner_name").alias("given_name")
    ).agg(F.count("*").alias("n_namesakes"))
    relation = (
        F.when(F.col("n_owners") == 0, "no_owner")
        .when(F.col("has_company"), "company")
        .when(F.col("host_name").isNull(), "no_host")
        .when(F.col("n_namesakes") > 0, "owner_hosted")
        .otherwise("third_party")
    )
    listings = parcels.join_by_address(datasets.hosted, address_stats).fillna(
        {"n_owners": 0}
    )
    listings = listings.withColumn("given_name", first_word("host_name"))
    return skew_join(
        listings, given_name_counts, [*ASSESSOR_ADDRESS_KEYS, "given_name"], "left"
    ).select("listing_id", "city", "host_name", "n_owners", relation.alias("relation"))


def approx_top_owners(
    spark: SparkSession, source: Source, *, share: float = 0.0005
) -> DataFrame:
    """Find owners that hold at least `share` of all parcels with an owner name, across cities.

    Map-side partial aggregation makes exact counts cheap enough that no approximation is needed.
    """
    parcel_counts = checkpointed(
        parcels.count_parcels_per_owner(Datasets(spark, source).raw("parcels"))
    )
    total = parcel_counts.agg(F.sum("n_parcels")).scalar()
    return parcel_counts.filter(F.col("n_parcels") / total >= share).select(
        "owner_name",
        F.col("n_parcels").alias("approx_parcels"),
        total.alias("total_parcels"),
    )


def owner_spelling_groups(
    spark: SparkSession, source: Source, *, min_length: int = 8
) -> DataFrame:
    """Group owner names within a city that are transitively linked by single-character edits.

    Names shorter than `min_length` are not linked, as they are prone to false matches.
    `group_name` is the variant with the most parcels. Names without a variant are excluded.
    """
    records = Datasets(spark, source).raw("parcels")
    names = checkpointed(parcels.count_parcels_per_owner(records, "city"))
    long_names = ensure_parallelism(names).filter(F.length("owner_name") >= min_length)
    edges = find_single_edit_links(long_names, ["city"], "owner_name")
    node = composite_key("city", "owner_name").alias("node")
    components = connected_components(
        edges.select(node, composite_key("city", "other").alias("other"))
    )
    # Components and their totals scale with the number of names, so neither may be broadcast.
    members = checkpointed(
        names.select("*", node).join(components.hint("merge"), "node").drop("node")
    )
    grouped = with_group_totals(
        members.hint("merge"),
        ["component"],
        F.min_by("owner_name", F.struct(-F.col("n_parcels"), "owner_name")).alias(
            "group_name"
        ),
        F.sum("n_parcels").alias("group_parcels"),
    )
    return grouped.select(
        "city", "owner_name", "n_parcels", "group_name", "group_parcels"
    )


def operator_networks(spark: SparkSession, source: Source) -> DataFrame:
    """Identify operators that span multiple accounts or companies via shared hosts and owners.

    Each network is a connected component, identified by its smallest listing ID. Edges link hosts
    to addresses and addresses to owners, which avoids generating listing pairs for large hosts
    or buildings.
    """

    def node_id(node_type: str, *key_cols: str) -> Column:
        return F.concat(F.lit(f"{node_type}:"), composite_key(*key_cols))

    datasets = Datasets(spark, source)
    address_node = node_id("address", *ASSESSOR_ADDRESS_KEYS).alias("address")
    owners = checkpointed(
        parcels.get_address_owners(datasets.raw("parcels"), datasets.stored)
    ).dropna()
    owned_addresses = owners.select(*ASSESSOR_ADDRESS_KEYS, address_node).distinct()
    listings = checkpointed(
        parcels.join_by_address(datasets.hosted, owned_addresses).select(
            "listing_id",
            "host_id",
            "address",
            F.coalesce(
                node_id("host", "host_id"), node_id("listing", "listing_id")
            ).alias("node"),
        )
    )
    ownership_edges = owners.select(node_id("owner", "owner_name"), address_node)
    networks = connected_components(
        listings.select("node", "address").dropna().union(ownership_edges)
    )

    members = checkpointed(
        skew_join(listings, networks, ["node"], "left").select(
            "listing_id", "host_id", F.coalesce("component", "node").alias("component")
        )
    )
    owner_nodes = networks.filter(F.col("node").startswith("owner:"))
    network_stats = (
        members.unionByName(owner_nodes, allowMissingColumns=True)
        .groupBy("component")
        .agg(
            F.min("listing_id").alias("network_id"),
            F.count("listing_id").alias("n_listings"),
            F.count_distinct("host_id").alias("n_hosts"),
            F.count("node").alias("n_owners"),
        )
    )
    return skew_join(members, network_stats, ["component"]).drop("component", "host_id")
