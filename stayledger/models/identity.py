"""Entity resolution of parcel owners and hosts.

Owner texts are parsed into parties. Identical parties share one graph node: businesses across all
cities, people and trusts only within a city, because different people often share a name. Five
matching rules then add edges. Each links a node to at most one best match or to a shared hub, so a
common name cannot transitively merge unrelated parties or cause a pairwise blowup.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger.algorithms.components import connected_components
from stayledger.algorithms.joins import (
    prefilter_by_bloom_filter,
    skew_join,
    with_group_totals,
)
from stayledger.algorithms.ranking import first_per_key, last_per_key
from stayledger.algorithms.spelling import edit_distance_join
from stayledger.functions.addresses import (
    ADDRESS_KEYS,
    ASSESSOR_ADDRESS_KEYS,
    street_key,
)
from stayledger.functions.owners import title_case
from stayledger.functions.parties import normalize_owner_text, parties
from stayledger.functions.text import blank_to_null, composite_key, first_word
from stayledger.operators import parcels
from stayledger.plans.datasets import Datasets
from stayledger.session import checkpointed, ensure_parallelism
from stayledger.sources.inputs import Source

MENTION_COLUMNS = (
    "source",
    "city",
    "source_key",
    "party_no",
    "kind",
    "name",
    "n_records",
)
# Minimum length for typo matching: shorter names are too often one edit from an unrelated name.
MIN_NAME_LENGTH = 8
# Maximum share of the names containing a word that have the same typo in it, beyond the first.
TYPO_RATE = 0.02


def owner_identity_resolution(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve every party in an owner text, and every host, to a person or business entity.

    Returns one row per `source`, `city`, `source_key` (the owner text or host id) and `party_no`,
    with its parcel or listing count as `n_records`. Matching rows share an `entity_id`; co-owners
    remain separate entities. The entity's name and totals are repeated on each row.
    """
    data = Datasets(spark, source)
    owners = checkpointed(_extract_owner_mentions(data.raw("parcels")))
    listings = checkpointed(
        data.hosted.filter(F.col("host_id").isNotNull()).select(
            "host_id", "host_name", *ADDRESS_KEYS, street_key()
        )
    )
    rental_parcels = parcels.get_rental_parcels(data.raw("parcels"), listings)
    rental_parcels = checkpointed(
        rental_parcels.select(
            *ASSESSOR_ADDRESS_KEYS, F.col("owner_raw").alias("source_key")
        ).distinct()
    )
    join_keys = ["city", "source_key"]
    landlords = checkpointed(
        skew_join(
            rental_parcels,
            prefilter_by_bloom_filter(owners, rental_parcels.select(*join_keys)),
            join_keys,
        )
    )
    edge_dfs = [
        _link_omitted_initials(owners),
        _link_by_co_owner(owners),
        _link_family_trusts(owners),
        _link_typos(owners),
        _link_hosts_to_owners(listings, landlords),
    ]
    components = connected_components(reduce(DataFrame.union, edge_dfs))
    mentions = owners.unionByName(
        _extract_host_mentions(listings), allowMissingColumns=True
    )
    return _with_entity_totals(_with_entity_ids(mentions, components))


def _with_entity_ids(mentions: DataFrame, components: DataFrame) -> DataFrame:
    """Add `entity_id`, and `is_alone` to flag mentions that share their id with no other."""
    duplicate_nodes = mentions.groupBy("node").count().filter(F.col("count") > 1)
    entity_key = F.coalesce("component", "node")
    shared_nodes = duplicate_nodes.join(components, "node", "full").select(
        "node", entity_key.alias("component")
    )
    is_singleton = F.col("component").isNull() & F.col("node").isNotNull()
    return skew_join(mentions, shared_nodes, ["node"], "left").select(
        *MENTION_COLUMNS,
        F.md5(entity_key).alias("entity_id"),
        is_singleton.alias("is_alone"),
    )


def _with_entity_totals(resolved: DataFrame) -> DataFrame:
    """Add each entity's name and totals. Singleton entities skip the shuffle."""
    is_host = F.col("source") == "host"
    n_records = F.col("n_records")
    record_counts = {
        "entity_parcels": F.when(is_host, 0).otherwise(n_records),
        "entity_listings": F.when(is_host, n_records).otherwise(0),
    }
    mentions = checkpointed(resolved.withColumn("name", title_case(F.col("name"))))
    singletons = mentions.filter("is_alone").withColumns(
        {"entity_name": F.col("name"), **record_counts}
    )
    clustered = with_group_totals(
        mentions.filter(~F.col("is_alone")),
        ["entity_id"],
        F.min_by("name", F.struct(is_host, -n_records, "name")).alias("entity_name"),
        *(F.sum(count).alias(name) for name, count in record_counts.items()),
    )
    return singletons.unionByName(clustered).drop("is_alone")


def _host_node_id() -> Column:
    return composite_key(F.lit("host"), "host_id")


def _owner_node_id(initial: Column | str = "initial") -> Column:
    scope = F.when(F.col("kind") == "business", "").otherwise(F.col("city"))
    return composite_key("kind", scope, "name", initial)


def _extract_owner_mentions(parcels_df: DataFrame) -> DataFrame:
    """Return one row per party in each distinct owner text of a city, with its `co_owners`.

    The first party's co-owners are all the other parties; every other party lists only the first.
    """
    grouped = parcels_df.groupBy("city", F.col("owner_raw").alias("source_key"))
    owner_texts = checkpointed(grouped.agg(F.count("*").alias("n_records")))
    position = F.col("place")
    names = F.col("parties.name")
    co_owners = F.when(position == 0, F.slice(names, 2, F.size(names))).otherwise(
        F.slice(names, 1, 1)
    )
    return (
        ensure_parallelism(owner_texts)
        .withColumn("text", normalize_owner_text("source_key"))
        .withColumn("parties", parties(F.col("text")))
        .select("*", F.posexplode_outer("parties").alias("place", "party"))
        .filter(position.isNotNull())
        .select(
            F.lit("owner").alias("source"),
            "city",
            "source_key",
            (position + 1).alias("party_no"),
            "party.*",
            "n_records",
            co_owners.alias("co_owners"),
        )
        .withColumn("node", _owner_node_id())
    )


def _extract_host_mentions(listings: DataFrame) -> DataFrame:
    """Return one mention per host id."""
    return listings.groupBy("host_id").agg(
        F.lit("host").alias("source"),
        F.col("host_id").alias("source_key"),
        F.lit(1).alias("party_no"),
        F.lit("host").alias("kind"),
        F.min(F.upper("host_name")).alias("name"),
        F.count("*").alias("n_records"),
        _host_node_id().alias("node"),
    )


def _link_omitted_initials(owners: DataFrame) -> DataFrame:
    """Link `DOE, JANE` to `DOE, JANE Q`, unless the city has a Jane Doe with another initial."""
    initial = blank_to_null("initial")
    return (
        owners.groupBy("kind", "city", "name")
        .agg(
            F.min(initial).alias("initial"),
            ((F.min(initial) == F.max(initial)) & F.bool_or(initial.isNull())).alias(
                "is_clear"
            ),
        )
        .filter("is_clear")
        .select(_owner_node_id().alias("a"), _owner_node_id(F.lit("")).alias("b"))
    )


def _link_by_co_owner(owners: DataFrame) -> DataFrame:
    """Link owners with the same name in different cities if they share a co-owner."""
    match_keys = ["name", "initial", "co_owner"]
    owner_pairs = owners.withColumn("co_owner", F.explode("co_owners"))
    node_bounds = owner_pairs.groupBy(*match_keys).agg(
        F.min("node").alias("hub"), F.max("node").alias("last")
    )
    hubs = checkpointed(node_bounds.filter(F.col("hub") != F.col("last")).drop("last"))
    linked = skew_join(
        prefilter_by_bloom_filter(owner_pairs, hubs.select(*match_keys)),
        hubs,
        match_keys,
    )
    return linked.select("node", "hub")


def _link_family_trusts(owners: DataFrame) -> DataFrame:
    """`DOE FAMILY TRUST` is run by the city's only trustee with the surname Doe."""
    is_trustee = (F.col("kind") == "person") & F.col("source_key").rlike(
        r"(?i)\bTRUSTEES?\b"
    )
    trustee = F.when(is_trustee, F.col("node"))
    return (
        owners.filter(is_trustee | (F.col("kind") == "trust"))
        .groupBy("city", "surname")
        .agg(
            F.min(F.when(~is_trustee, F.col("node"))).alias("trust"),
            F.when(F.min(trustee) == F.max(trustee), F.min(trustee)).alias("trustee"),
        )
        .select("trust", "trustee")
        .dropna()
    )


def _link_typos(owners: DataFrame) -> DataFrame:
    """Link a name with one misspelled word to an existing name with that word corrected.

    Word frequencies are computed per city, so records from other cities do not affect the result.
    """
    name_key = ["city", "kind", "name"]
    # The node id repeats the whole key, so shuffle only the initial and rebuild the id afterwards.
    names = owners.select(*name_key, "initial", "n_records")
    n_parcels = F.sum("n_records").alias("n_parcels")
    names = checkpointed(
        first_per_key(names, name_key, [-F.col("n_records"), "initial"], n_parcels)
    )
    words = names.select("*", F.posexplode(F.split("name", " ")).alias("place", "word"))

    def correct_word(word: Column, position: Column) -> Column:
        return F.when(position == F.col("place"), F.col("meant")).otherwise(word)

    eligible_words = words.filter(F.length("name") >= MIN_NAME_LENGTH)
    corrected = skew_join(
        eligible_words, _find_misspellings(words), ["city", "word"]
    ).select(
        *name_key[:2],
        F.array_join(F.transform(F.split("name", " "), correct_word), " ").alias(
            "name"
        ),
        _owner_node_id().alias("slip"),
    )
    matched = skew_join(corrected, names, name_key).withColumn("node", _owner_node_id())
    return first_per_key(matched, ["slip"], [-F.col("n_parcels"), "name"]).select(
        "slip", "node"
    )


def _find_misspellings(words: DataFrame) -> DataFrame:
    """Pair each rare `word` in a city with the more frequent words (`meant`) one edit away."""
    word_counts = checkpointed(
        words.groupBy("city", "word").agg(
            F.count("*").alias("n_names"), F.sum("n_parcels").alias("n_parcels")
        )
    )
    frequent_words = word_counts.filter(F.col("n_names") > 1).toDF(
        "city", "meant", "meant_names", "meant_parcels"
    )
    is_rare = F.col("n_names") <= 1 + TYPO_RATE * F.col("meant_names")
    similar_pairs = edit_distance_join(
        word_counts, frequent_words, ["city"], "word", "meant", 1
    )
    typos = similar_pairs.filter(
        is_rare & (F.col("n_parcels") < F.col("meant_parcels"))
    )
    return typos.select("city", "word", "meant")


def _link_hosts_to_owners(listings: DataFrame, landlords: DataFrame) -> DataFrame:
    """Link each host to the owner with the same first name who owns most of their addresses.

    Falls back to the business that owns the majority of them. All nodes with the selected name at
    the host's addresses are linked, regardless of city.
    """
    candidate_columns = ["host_id", "name", "node"]
    candidates = checkpointed(
        _match_owners_by_first_name(listings, landlords)
        .select(*candidate_columns, F.lit(1).alias("votes"))
        .union(
            _find_majority_businesses(listings, landlords).select(
                *candidate_columns, F.lit(0)
            )
        )
    )
    vote_counts = candidates.groupBy("host_id", "name").agg(
        F.sum("votes").alias("votes")
    )
    best_names = first_per_key(vote_counts, ["host_id"], [-F.col("votes"), "name"])
    matched = skew_join(candidates, best_names, ["host_id", "name"], "left_semi")
    return matched.select(_host_node_id().alias("host"), "node")


def _match_owners_by_first_name(listings: DataFrame, landlords: DataFrame) -> DataFrame:
    """Match each host address to one owner whose name has the same first word as the host's."""
    join_keys = [*ASSESSOR_ADDRESS_KEYS, "word"]
    hosts = (
        listings.withColumn("word", first_word("host_name"))
        .select(*join_keys, "host_id")
        .distinct()
    )
    owners = landlords.withColumn("word", first_word("name")).select(
        *join_keys, "name", "node"
    )
    return skew_join(hosts, first_per_key(owners, join_keys, ["node"]), join_keys)


def _find_majority_businesses(listings: DataFrame, landlords: DataFrame) -> DataFrame:
    """Find the business that solely owns at least two, and over half, of a host's addresses."""
    is_sole_business = F.bool_and(F.col("kind") == "business") & (
        F.min("node") == F.max("node")
    )
    businesses = landlords.groupBy(*ASSESSOR_ADDRESS_KEYS).agg(
        F.when(is_sole_business, F.min(F.struct("name", "node"))).alias("business")
    )
    host_addresses = (
        listings.select("host_id", *ASSESSOR_ADDRESS_KEYS).dropna().distinct()
    )
    grouped = skew_join(
        host_addresses, businesses, ASSESSOR_ADDRESS_KEYS, "left"
    ).groupBy("host_id", "business")
    count = F.col("count")
    top_business = last_per_key(
        grouped.count(), ["host_id"], [count], F.sum(count).alias("n_addresses")
    )
    majority_business = top_business.filter(
        (count > 1) & (2 * count > F.col("n_addresses"))
    )
    return majority_business.select("host_id", "business.*").dropna()
