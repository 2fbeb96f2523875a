"""Resolve premise ids into business entities using shared place keys and licences."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platelens.functions.text import non_empty
from platelens.lookup.places import with_place_key
from platelens.operators import scoring
from platelens.operators.cleaning import drop_anonymous
from platelens.plans.components import build_star_edges, with_connected_components
from platelens.plans.joins import lookup_join
from platelens.plans.staging import materialize


def resolve_premises(inspections: DataFrame, as_of: datetime) -> DataFrame:
    """Map each premise id to its business entity and that entity's overall score.

    Two ids are linked if they share a place key or a licence. Each connected component is one
    entity, identified by its minimum premise id.
    """
    variants = (
        drop_anonymous(inspections)
        .groupBy("premise_id", "name", "address", "establishment_id")
        .agg(*scoring.counter_aggregates(scoring.is_recent(as_of)))
    )
    variants = materialize(with_place_key(variants).drop("name", "address"))
    link_keys = F.array(
        F.concat(F.lit("place:"), "place_key"),
        F.concat(F.lit("licence:"), non_empty("establishment_id")),
    )
    memberships = variants.select(
        "premise_id", F.explode(link_keys).alias("link")
    ).dropna()
    edges = build_star_edges(memberships, "premise_id", "link")

    premises = variants.groupBy("premise_id").agg(*scoring.sum_counters())
    premises = with_connected_components(
        premises, "premise_id", edges, spread_by="premise_id"
    )
    entities = premises.groupBy("component").agg(
        F.min("premise_id").alias("entity_id"),
        F.count("*").alias("entity_size"),
        *scoring.sum_counters(),
    )
    entities = scoring.with_score(entities).select(
        "component",
        "entity_id",
        "entity_size",
        F.col("score").alias("entity_score"),
        F.col("bucket").alias("entity_bucket"),
    )
    members = premises.select("premise_id", "component")
    return lookup_join(members, entities, ["component"], spread_by="premise_id").drop(
        "component"
    )
