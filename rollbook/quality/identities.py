"""Identity resolution checks: duplicate students, unmatched test records and conflicting IDs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, col, concat, explode, expr, lit

from rollbook.functions.cells import date, text, cast_columns, parse_integer
from rollbook.functions.text import normalize_name, normalize_id
from rollbook.operators.columns import filter_not_null, union_by_name
from rollbook.operators.components import connected_components, relabel_nodes
from rollbook.operators.lookup import skew_aware_join
from rollbook.session import materialize
from rollbook.transforms import act, students, toscrf


def find_dual_enrolled_students(exports: DataFrame) -> DataFrame:
    """Find students listed more than once in an export, and the row that deduplication keeps."""
    student_counts = (
        students.screen(exports)
        .passed()
        .groupBy("exported_at", "local_id")
        .agg(
            expr("count(*) AS row_count"),
            expr("sort_array(collect_set(school_id)) AS school_ids"),
            expr("min(school_id) AS kept_school_id"),
            expr(
                "min_by(row_id, (school_id IS NULL, school_id, row_id)) AS kept_row_id"
            ),
        )
    )
    return student_counts.filter("row_count > 1")


def find_unrecorded_leavers(exports: DataFrame) -> DataFrame:
    """Find students missing from the latest export whose last record had no exit code.

    The load never deletes rows, so they remain active in the dimension and accountability counts.
    """
    latest_records = students.get_latest_students(students.screen(exports).passed())
    is_missing_from_latest = (
        col("exported_at") < exports.agg(F.max("exported_at")).scalar()
    )
    return (
        students.to_dimension_rows(latest_records, "exported_at")
        .filter(col("is_active") & is_missing_from_latest)
        .selectExpr(
            "local_id", "ssid", "school_id", "grade", "exported_at AS last_listed_at"
        )
    )


def build_crosswalk_lookup(crosswalks: DataFrame) -> DataFrame:
    """Return the effective mapping for each ACT ID. ``distinct_ssids > 1`` indicates a conflict."""
    pair_counts = (
        act.extract_id_mappings(crosswalks)
        .groupBy("act_id", "ssid")
        .agg(
            expr("count(*) AS mapping_rows"),
            expr("min(struct(file_name, row_id)) AS place"),
        )
    )
    return pair_counts.groupBy("act_id").agg(
        expr("min_by(ssid, place) AS ssid"),
        expr("min(place.file_name) AS file_name"),
        expr("sum(mapping_rows) AS mapping_rows"),
        expr("count(ssid) AS distinct_ssids"),
    )


def count_unmatched_sittings(sittings: DataFrame) -> DataFrame:
    """Count ACT sittings without a state ID, per school and year."""
    return sittings.groupBy(*act.COHORT).agg(
        expr("count(*) AS sittings"),
        expr("count_if(ssid IS NULL) AS unmatched_sittings"),
        expr("count(DISTINCT if(ssid IS NULL, act_id, NULL)) AS unmatched_ids"),
        expr("count_if(ssid IS NULL) / count(*) AS unmatched_share"),
    )


def match_by_name_and_birthday(sheets: DataFrame, student_dim: DataFrame) -> DataFrame:
    """Match tested sheet rows that lack a valid ID to students by name and date of birth.

    Students are exploded to every combination of legal and display names and aggregated by join
    key, so the match is a single equi-join with no fan-out.
    """
    join_keys = ["birthday", "last", "first"]
    name_variants = student_dim.withColumnRenamed("date_of_birth", "birthday")
    for part in ("last", "first"):
        variants = array_distinct(
            array(normalize_name(f"legal_{part}"), normalize_name(f"display_{part}"))
        )
        name_variants = name_variants.withColumn(part, explode(variants))
    candidates = name_variants.groupBy(*join_keys).agg(
        expr("count(*) AS candidates"), expr("min(local_id) AS candidate")
    )
    missing_id_df = toscrf.screen(sheets).with_reason().filter("reason = 'no_id'")
    normalized_df = missing_id_df.select(
        "row_id",
        date("birthday").alias("birthday"),
        normalize_name("last_name").alias("last"),
        normalize_name("first_name").alias("first"),
    )
    return skew_aware_join(normalized_df, candidates, join_keys).selectExpr(
        "row_id",
        "coalesce(candidates, 0) AS candidates",
        "if(candidates = 1, candidate, NULL) AS matched_local_id",
    )


def build_id_links(
    exports: DataFrame, spells: DataFrame, crosswalks: DataFrame
) -> DataFrame:
    """Return the distinct pairs of a district or ACT ``id`` (e.g. ``local:7``) and an ``ssid``.

    Either column can be null when a record has only one of the two IDs.
    """
    local_links = [
        cast_columns(df, {"local_id": "bigint", "ssid": "bigint"}).selectExpr(
            "concat('local:', local_id) AS id", "ssid"
        )
        for df in (exports, spells)
    ]
    act_links = crosswalks.select(
        concat(lit("act:"), normalize_id(text("id_act"))).alias("id"),
        parse_integer("id_state_assign").alias("ssid"),
    )
    return union_by_name([*local_links, act_links]).distinct()


def group_linked_ids(links: DataFrame) -> DataFrame:
    """Group IDs into connected components, using the links from :func:`build_id_links` as edges.

    Two IDs of the same type in a group indicate one student split across IDs, or two merged.

    Every edge ends at a state ID, and nearly every other ID links to only one. Each ID is therefore
    first mapped to its minimum state ID, so the graph search only covers state IDs sharing an ID.
    """
    links = materialize(links, "id-links")
    min_ssids = (
        filter_not_null(links, "id").groupBy("id").agg(expr("min(ssid) AS anchor"))
    )
    edges = skew_aware_join(links, min_ssids, ["id"], "inner").selectExpr(
        "ssid AS a", "anchor AS b"
    )
    state_ids = filter_not_null(links, "ssid").select("ssid").distinct()
    all_ids = min_ssids.unionByName(
        state_ids.selectExpr("concat('ssid:', ssid) AS id", "ssid AS anchor")
    )
    members = relabel_nodes(all_ids, "anchor", connected_components(edges)).selectExpr(
        "id",
        "substring_index(id, ':', 1) AS id_kind",
        "coalesce(string(anchor), id) AS component",
    )
    members = materialize(members, "id-groups")
    id_type_counts = ", ".join(
        f"count_if(id_kind = '{id_type}')" for id_type in ("act", "local", "ssid")
    )
    groups = members.groupBy("component").agg(
        expr("min(id) AS group_id"),
        expr("count(*) AS group_size"),
        expr(f"greatest({id_type_counts}) > 1 AS is_conflict"),
    )
    return skew_aware_join(members, groups, ["component"]).selectExpr(
        "id_kind",
        "substr(id, length(id_kind) + 2) AS id_value",
        "group_id",
        "group_size",
        "is_conflict",
    )
