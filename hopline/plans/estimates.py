"""Reports built on estimates, samples, link graphs and learned checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopline.functions.text import host_key, phone_key
from hopline.operators import estimates as E
from hopline.operators import graph as G
from hopline.operators import learned as LR
from hopline.operators.quality import findings
from hopline.plans import common
from hopline.presets import RECORD_FIELDS


def approx_distinct_ids_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct breweries per country over the whole history (within 5%)."""
    return E.distinct_estimate(common.load(spark, root), ["country"], "id")


def approx_distinct_ids_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct breweries per snapshot date (within 5%)."""
    return E.distinct_estimate(common.load(spark, root), ["snapshot_date"], "id")


def sampled_quality_audit(spark: SparkSession, root: str, n: int = 100, seed: int = 7) -> DataFrame:
    """A seeded uniform sample of ``n`` flagged records per severity for manual review."""
    flagged = findings(common.load(spark, root).select("file_name", "landed_at", *RECORD_FIELDS))
    sample = E.sample_per_group(flagged, "status", n, seed)
    return sample.select("status", "id", "name", "field_status")


def duplicate_brewery_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Ids linked, directly or through others, by a shared phone number or web host."""
    rows = common.load(spark, root).where(F.col("id").isNotNull())
    phones = rows.select("id", F.concat(F.lit("phone:"), phone_key("phone")).alias("key"))
    hosts = rows.select("id", F.concat(F.lit("host:"), host_key("website_url")).alias("key"))
    edges = phones.unionByName(hosts).where(F.col("key").isNotNull())
    return G.clusters(edges)


def brewery_type_imputation(spark: SparkSession, root: str) -> DataFrame:
    """Predict the type of records that lack one, from name, address and place of typed records.

    One row per distinct untyped record (id, name, address_1, city, state_province, country) of the
    load, with the predicted type and the model's posterior probability of it.
    """
    load = common.load(spark, root)
    model = LR.train_type_model(load)
    untyped = (
        load.where(LR.normalized_type().isNull())
        .select("id", "name", "address_1", "city", "state_province", "country")
        .distinct()
        .withColumn("rid", F.sha2(F.to_json(F.struct("id", "name", "address_1", "city", "state_province", "country")), 256))
    )
    pred = LR.predict_type(untyped, model)
    return untyped.join(pred, on="rid").select(
        "id", "name", "address_1", "city", "state_province", "country", "predicted_type", "confidence"
    )


def postal_format_model(spark: SparkSession, root: str) -> DataFrame:
    """Postal codes whose shape is not among their country's usual shapes, with counts.

    A shape writes digits as ``9`` and letters as ``A``; a country's usual shapes are learned
    from the load (at least 1% of its codes). This replaces the single digits-only rule.
    """
    load = common.load(spark, root).where(F.col("postal_code").isNotNull())
    usual = LR.usual_shapes(load).select(F.col("country").alias("u_country"), F.col("shape").alias("u_shape"))
    shaped = load.select("country", "postal_code", LR.postal_shape(F.col("postal_code")).alias("shape"))
    odd = shaped.join(
        usual,
        shaped["country"].eqNullSafe(usual["u_country"]) & (shaped["shape"] == usual["u_shape"]),
        "left_anti",
    )
    # A country without any usual shape has too few codes to judge the others by.
    learned = usual.select("u_country").distinct()
    odd = odd.join(learned, odd["country"].eqNullSafe(learned["u_country"]), "left_semi")
    return odd.groupBy("country", "postal_code", "shape").agg(F.count(F.lit(1)).alias("rows"))
