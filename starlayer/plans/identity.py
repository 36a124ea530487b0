"""Customer identity: CRM and ERP records that denote the same person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlayer.operators.components import connected_components
from starlayer.plans.silver import ERP_CUSTOMER_PREFIX
from starlayer.sources.raw import RawTables


def normalized_number(c: str) -> Column:
    """Trimmed, upper-cased, one leading ERP prefix and every ``-`` removed."""
    up = F.upper(F.trim(F.col(c)))
    stripped = F.when(up.startswith(ERP_CUSTOMER_PREFIX), F.substring(up, len(ERP_CUSTOMER_PREFIX) + 1, 2_147_483_647)).otherwise(up)
    return F.replace(stripped, F.lit("-"), F.lit(""))


def customer_identity_links(raw: RawTables) -> DataFrame:
    """One row per customer number with its identity group (the smallest
    number linked to it, directly or transitively) and the group's size.

    Numbers from the three sources are one node when equal after
    normalisation. Two numbers are linked when a CRM record of each has the
    same (first name, last name, birth date) profile, the birth date coming
    from an ERP demographic row of the same number. Each profile links its
    numbers to the profile's smallest number, so no profile expands into all
    of its pairs.
    """
    crm = raw.crm_cust_info.select(
        normalized_number("cst_key").alias("number"),
        F.lower(F.trim("cst_firstname")).alias("first"),
        F.lower(F.trim("cst_lastname")).alias("last"),
    )
    erp = raw.erp_cust_az12.select(normalized_number("cid").alias("number"), "bdate")
    nodes = (
        crm.select("number")
        .unionByName(erp.select("number"))
        .unionByName(raw.erp_loc_a101.select(normalized_number("cid").alias("number")))
        .where(F.col("number").isNotNull())
        .distinct()
        .withColumnRenamed("number", "node")
    )
    profiles = (
        crm.join(erp.where(F.col("bdate").isNotNull()), "number")
        .where(F.col("first").isNotNull() & F.col("last").isNotNull())
        .select("number", "first", "last", "bdate")
        .distinct()
    )
    rep = profiles.groupBy("first", "last", "bdate").agg(F.min("number").alias("_rep"))
    edges = profiles.join(rep, ["first", "last", "bdate"]).select(F.col("number").alias("src"), F.col("_rep").alias("dst"))
    comp = connected_components(nodes, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("customer_number"), F.col("component").alias("group_id"), "group_size"
    )


def customer_duplicate_candidates(customer_rows: DataFrame) -> DataFrame:
    """Customer records that likely denote one person under different
    customer numbers.

    Records are clustered by birth date and the Soundex codes of first and
    last name, a phonetic match that tolerates spelling variants. A cluster
    is a candidate when it holds more than one customer number. Each record
    of such a cluster is reported with the cluster's smallest number
    (``cluster_id``), its count of numbers and countries, the similarity of
    the record's name to the cluster's first name in order (1 minus the
    edit distance over the longer length) and whether its country equals
    the cluster's. Clusters are aggregates, so no cluster is expanded into
    its pairs and a large cluster costs no more than a small one.
    """
    full_name = F.concat_ws(" ", F.lower(F.trim("first_name")), F.lower(F.trim("last_name")))
    recs = customer_rows.where(
        F.col("birthdate").isNotNull() & F.col("first_name").isNotNull() & F.col("last_name").isNotNull()
    ).select(
        "customer_number",
        "first_name",
        "last_name",
        "birthdate",
        "country",
        full_name.alias("_name"),
        F.soundex(F.trim("first_name")).alias("_sx_first"),
        F.soundex(F.trim("last_name")).alias("_sx_last"),
    ).where((F.col("_sx_first") != "") & (F.col("_sx_last") != ""))
    key = ["birthdate", "_sx_first", "_sx_last"]
    clusters = recs.groupBy(*key).agg(
        F.count_distinct("customer_number").alias("cluster_numbers"),
        F.count_distinct("country").alias("cluster_countries"),
        F.min(F.struct("customer_number", "_name", "country")).alias("_rep"),
    ).where(F.col("cluster_numbers") > 1)
    joined = recs.join(clusters, key)
    longest = F.greatest(F.length("_name"), F.length("_rep._name"))
    similarity = F.when(longest == 0, F.lit(1.0)).otherwise(
        1 - F.levenshtein("_name", F.col("_rep._name")) / longest
    )
    return joined.select(
        F.col("_rep.customer_number").alias("cluster_id"),
        "customer_number",
        "first_name",
        "last_name",
        "birthdate",
        "country",
        "cluster_numbers",
        "cluster_countries",
        similarity.cast("double").alias("name_similarity"),
        F.coalesce(F.col("country") == F.col("_rep.country"), F.lit(False)).alias("same_country"),
    )
