"""Entry points for the model jobs.

``location`` is an existing warehouse or a directory of landed extracts. Model metrics and summaries
are written to ``warehouse_dir``, which defaults to a new warehouse in the scratch directory.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from rollbook.models import forecasts, profiles, school_effects
from rollbook.models.regression import Forecast
from rollbook.plans.preview import open_tables
from rollbook.session import (
    rebind_to_session,
    create_small_df,
    clone_session_with_small_tasks,
)
from rollbook.settings import DEFAULT_SETTINGS, Settings
from rollbook.warehouse import tables
from rollbook.warehouse.store import Warehouse
from rollbook.warehouse.tables import Table

logger = logging.getLogger(__name__)

LANGUAGE_PROFILES = Table(
    "model_language_profiles", {"profile": "int", "students": "bigint"}
)
MODEL_QUALITY = Table(
    "model_quality",
    {
        "model": "string",
        "metric": "string",
        "value": "double",
        "fitted_at": "timestamp",
    },
)


def adjusted_school_scores(
    spark: SparkSession,
    location: str,
    student_penalty: float = 1.0,
    school_penalty: float = 10.0,
) -> DataFrame:
    """Compute each school's state math score, controlling for student effects."""
    results_df = open_tables(spark, location).read(tables.RISE_MATH)
    return school_effects.compute_adjusted_scores(
        results_df, student_penalty, school_penalty
    )


def predict_act_composite(
    spark: SparkSession, location: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Predict each student's ACT composite from grade 9-10 scores with a model fit on local data."""
    read_table = open_tables(spark, location).read
    forecast = forecasts.forecast_act_composite(
        read_table(tables.ASPIRE_PLUS), read_table(tables.ACT)
    )
    return _record_model_metrics(
        forecast, "act_composite", Warehouse(spark, warehouse_dir)
    )


def predict_rise_proficiency(
    spark: SparkSession, location: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Predict proficiency on the spring RISE ELA test from the autumn reading benchmark."""
    read_table = open_tables(spark, location).read
    forecast = forecasts.forecast_spring_proficiency(
        read_table(tables.READING), read_table(tables.RISE_ELA)
    )
    return _record_model_metrics(
        forecast, "spring_proficiency", Warehouse(spark, warehouse_dir)
    )


def predict_chronic_absence(
    spark: SparkSession,
    location: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Predict each student's risk of chronic absence in a school year from prior attendance."""
    attendance_df = open_tables(
        clone_session_with_small_tasks(spark), location, settings
    ).read(tables.ATTENDANCE)
    forecast = forecasts.chronic_absence(attendance_df)
    scored_df = _record_model_metrics(
        forecast, "chronic_absence", Warehouse(spark, warehouse_dir)
    )
    return rebind_to_session(spark, scored_df)


def cluster_language_profiles(
    spark: SparkSession,
    location: str,
    warehouse_dir: str | None = None,
    groups: int = 4,
) -> DataFrame:
    """Cluster language learners into skill profiles for instructional planning."""
    skill_profiles = profiles.cluster_skill_profiles(
        open_tables(spark, location).read(tables.WIDA), groups
    )
    Warehouse(spark, warehouse_dir).replace(LANGUAGE_PROFILES, skill_profiles.summary)
    return skill_profiles.students


def _record_model_metrics(
    forecast: Forecast, model: str, warehouse: Warehouse
) -> DataFrame:
    logger.info("%s on held-out rows: %s", model, forecast.quality)
    metric_rows = (
        {"model": model, "metric": metric, "value": value}
        for metric, value in forecast.quality.items()
    )
    metrics_df = create_small_df(
        warehouse.spark, metric_rows, "model string, metric string, value double"
    )
    warehouse.append(
        MODEL_QUALITY, metrics_df.selectExpr("*", "current_timestamp() AS fitted_at")
    )
    return forecast.rows
