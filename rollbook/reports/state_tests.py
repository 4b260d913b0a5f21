"""Accountability reports for RISE, the state test for grades 3-8.

``facts_by_subject`` maps each subject to its fact table.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, floor

from rollbook.assessments import PROFICIENT_LEVEL, RISE_GRADES, RISE_STRANDS
from rollbook.functions.school_years import format_year_label
from rollbook.operators.columns import filter_not_null, union_by_name
from rollbook.operators.lookup import skew_aware_join
from rollbook.operators.ranking import with_rank_columns


def compute_subgroup_proficiency(
    accountability_df: DataFrame, facts_by_subject: Mapping[str, DataFrame]
) -> DataFrame:
    """Compute the proficiency rate of full-year students per school, year, subject and subgroup.

    ``accountability_df`` is the student accountability view. Small groups are not suppressed.
    """
    levels_df = (
        filter_not_null(_union_subjects(facts_by_subject, "performance"), "performance")
        .groupBy("ssid", "label", "subject")
        .agg(expr("max(performance) AS level"))
    )
    full_year_df = accountability_df.filter("enrolled_160_days").withColumn(
        "label", format_year_label(col("school_year"))
    )
    subgroups_df = full_year_df.join(levels_df, ["ssid", "label"]).selectExpr(
        "*",
        """explode(array(
            'all', if(has_iep, 'iep', NULL), if(is_ml, 'ml', NULL), concat('race:', race)
        )) AS subgroup""",
    )
    proficient_count_expr = f"count_if(level >= {PROFICIENT_LEVEL})"
    return (
        filter_not_null(subgroups_df, "subgroup")
        .groupBy("school_id", "school_year", "subject", "subgroup")
        .agg(
            expr("count(*) AS tested"),
            expr(f"{proficient_count_expr} AS proficient"),
            expr(f"{proficient_count_expr} / count(*) AS proficient_share"),
        )
    )


def compute_participation_rates(
    enrollment_df: DataFrame, facts_by_subject: Mapping[str, DataFrame]
) -> DataFrame:
    """Compute the share of full-year students in tested grades who have a score from any school."""
    required_subjects_expr = ", ".join(
        f"if(grade IN {RISE_GRADES[subject]}, '{subject}', NULL)"
        for subject in facts_by_subject
    )
    required_tests_df = (
        filter_not_null(
            enrollment_df.filter("enrolled_160_days"), "local_id", "school_code"
        )
        .withColumn("label", format_year_label(col("school_year")))
        .selectExpr("*", f"explode(array({required_subjects_expr})) AS subject")
    )
    scored_df = (
        filter_not_null(_union_subjects(facts_by_subject, "scale_score"), "scale_score")
        .selectExpr("ssid", "label", "subject", "true AS tested")
        .distinct()
    )
    group_cols = ("school_code", "school_year", "subject")
    per_student_df = (
        skew_aware_join(
            filter_not_null(required_tests_df, "subject"),
            scored_df,
            ["ssid", "label", "subject"],
        )
        .groupBy(*group_cols, "local_id")
        .agg(expr("bool_or(tested) AS tested"))
    )
    return per_student_df.groupBy(*group_cols).agg(
        expr("count(*) AS due_students"),
        expr("count_if(tested) AS tested_students"),
        expr("count_if(tested) / count(*) AS participation"),
    )


def find_weakest_strands(
    facts_by_subject: Mapping[str, DataFrame], top_n: int = 2
) -> DataFrame:
    """Return the ``top_n`` strands by below-standard share per subject, year, school and grade."""

    def unpivot_strands(subject: str) -> DataFrame:
        strands = RISE_STRANDS[subject]
        stack_args = ", ".join(
            f"'{strand}', {strand}_performance" for strand in strands
        )
        return facts_by_subject[subject].selectExpr(
            f"'{subject}' AS subject",
            "school_year",
            "school_name",
            "grade",
            f"stack({len(strands)}, {stack_args}) AS (strand, level)",
        )

    group_cols = ("subject", "school_year", "school_name", "grade")
    strand_rates_df = (
        filter_not_null(
            union_by_name(map(unpivot_strands, facts_by_subject)),
            "school_name",
            "level",
        )
        .groupBy(*group_cols, "strand")
        .agg(
            expr("count(*) AS scored"),
            expr("count_if(level = 1) AS below_standard"),
            expr("count_if(level = 1) / count(*) AS below_share"),
        )
    )
    window_spec = (
        f"PARTITION BY {', '.join(group_cols)} ORDER BY below_share DESC, strand"
    )
    return strand_rates_df.selectExpr(
        *group_cols,
        f"row_number() OVER ({window_spec}) AS place",
        *("strand", "scored", "below_standard", "below_share"),
    ).filter(col("place") <= top_n)


def compute_growth_percentiles(
    facts_by_subject: Mapping[str, DataFrame], band_width: int = 10
) -> DataFrame:
    """Compute the mean student growth percentile per subject, year and school.

    A student's cohort is everyone who took the same test and scored in the same band of
    ``band_width`` points in the previous year and grade. The growth percentile is the percentage
    of the cohort with a lower score, counting ties (including the student) as half, so 50 is
    typical growth at any level.
    """
    scores_df = union_by_name(
        filter_not_null(fact_df, "scale_score").selectExpr(
            f"'{subject}' AS subject",
            "ssid",
            "school_year",
            "grade",
            "school_name",
            "scale_score",
        )
        for subject, fact_df in facts_by_subject.items()
    )
    prior_bands_df = scores_df.select(
        "subject",
        "ssid",
        format_year_label(expr("try_cast(right(school_year, 2) AS INT) + 1")).alias(
            "school_year"
        ),
        expr("grade + 1 AS grade"),
        floor(col("scale_score") / band_width).alias("band"),
    )
    matched_df = scores_df.join(
        prior_bands_df, ["subject", "ssid", "school_year", "grade"]
    )
    ranked_df = with_rank_columns(
        matched_df, "scale_score", ["subject", "school_year", "grade", "band"]
    )
    return (
        filter_not_null(ranked_df, "school_name")
        .groupBy("subject", "school_year", "school_name")
        .agg(
            expr("count(*) AS students"),
            expr(
                "100 * avg(1 - pct_rank + 0.5 / cohort_size) AS mean_growth_percentile"
            ),
        )
    )


def _union_subjects(
    facts_by_subject: Mapping[str, DataFrame], value_col: str
) -> DataFrame:
    return union_by_name(
        fact_df.selectExpr(
            "ssid", "school_year AS label", f"'{subject}' AS subject", value_col
        )
        for subject, fact_df in facts_by_subject.items()
    )
