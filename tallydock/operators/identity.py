"""Entity resolution for customer accounts, using exact and fuzzy (edit distance 1) name matching."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id, struct

from tallydock.operators.components import connected_components
from tallydock.operators.dimensions import customer_rows
from tallydock.operators.scaling import LookupTable, ensure_parallelism
from tallydock.workspace import materialize


def _normalize_names(customers: DataFrame) -> DataFrame:
    """Return each row's ``customer_id`` and lowercased ``name``, with extra spaces removed and blanks set to null."""
    normalized_name = (
        "nullif(trim(regexp_replace(lower(customer_name), ' +', ' ')), '')"
    )
    return customer_rows(customers).selectExpr(
        "customer_id", f"{normalized_name} AS name"
    )


def resolve_identities(customers: DataFrame) -> DataFrame:
    """Return each customer id with its ``group_id`` (the smallest id in its group) and ``group_size``.

    Ids that ever shared a name are linked, and each connected component forms a group. Each id is
    linked only to the smallest id with that name, which avoids a quadratic number of edges for common names.
    """
    names = materialize(_normalize_names(customers).distinct())
    non_null_names = names.filter("name IS NOT NULL")
    name_stats = non_null_names.groupBy("name").agg(
        F.min("customer_id").alias("first_id"), count("*").alias("ids")
    )
    shared_names = LookupTable(name_stats.filter("ids > 1").drop("ids"), ["name"])
    components = connected_components(
        shared_names.attach(non_null_names, "inner").select("customer_id", "first_id")
    )
    group_sizes = components.groupBy(col("root").alias("group_id")).agg(
        (count("*") + 1).alias("group_size")
    )
    customer_groups = (
        names.select("customer_id")
        .distinct()
        .join(
            components.withColumnRenamed("node", "customer_id"), "customer_id", "left"
        )
        .selectExpr("customer_id", "coalesce(root, customer_id) AS group_id")
    )
    return (
        LookupTable(group_sizes, ["group_id"])
        .attach(customer_groups)
        .selectExpr("customer_id", "group_id", "coalesce(group_size, 1) AS group_size")
    )


def find_similar_names(customers: DataFrame) -> DataFrame:
    """Return all pairs of names with a Levenshtein distance of 1.

    Each name is hashed along with each of its single-character deletion variants. Two names differ by
    a substitution if they match after deleting the same position, and by an insertion if one is a
    deletion variant of the other. The candidate joins therefore shuffle hashes instead of names and,
    barring collisions, yield only true matches.
    """
    by_name = _normalize_names(customers).filter("name IS NOT NULL").groupBy("name")
    distinct_names = by_name.agg(F.min("customer_id").alias("id"))
    names = materialize(
        distinct_names.withColumn("name_no", monotonically_increasing_id())
    )
    deletion_variants = (
        ensure_parallelism(names, "name_no")
        .selectExpr("*", "explode(sequence(1, length(name))) AS cut")
        .selectExpr(
            "name_no", "cut", "xxhash64(overlay(name, '', cut, 1)) AS remainder"
        )
    )
    position_keys = deletion_variants.selectExpr(
        "xxhash64(remainder, cut) AS key", "name_no"
    )
    # Spark estimates the size of the deletion variants from the compressed source names and would
    # broadcast them. Both sides of each join here grow with the number of names, so force sort-merge joins.
    substitutions = position_keys.toDF("key", "one").join(
        position_keys.toDF("key", "other").hint("merge"), "key"
    )
    full_name_keys = names.selectExpr("xxhash64(name) AS key", "name_no AS other")
    insertions = deletion_variants.selectExpr(
        "remainder AS key", "name_no AS one"
    ).join(full_name_keys.hint("merge"), "key")
    pairs = (
        substitutions.filter("one < other")
        .unionByName(insertions)
        .select("one", "other")
        .distinct()
    )

    name_lookup = names.select("name_no", struct("name", "id")).hint("merge")
    candidates = pairs.join(name_lookup.toDF("one", "x"), "one").join(
        name_lookup.toDF("other", "y"), "other"
    )
    # Hashes can collide, so verify the edit distance on the actual names.
    return (
        candidates.filter("levenshtein(x.name, y.name, 1) = 1")
        .selectExpr("least(x, y) AS a", "greatest(x, y) AS b")
        .selectExpr(
            "a.name AS name_a", "b.name AS name_b", "a.id AS id_a", "b.id AS id_b"
        )
    )
