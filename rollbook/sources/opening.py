"""Factory that selects the source reader for an input folder."""

from pyspark.sql import SparkSession

from rollbook.filesystem import FileSystem
from rollbook.session import get_conf_by_prefix
from rollbook.sources.database import Database
from rollbook.sources.extracts import Sources
from rollbook.sources.landed import LandedSources
from rollbook.sources.live import LiveSources
from rollbook.sources.student_system import StudentSystem

DATABASE_CONF = "spark.rollbook.source"
RELATIONS_CONF = "spark.rollbook.relation"


def open_sources(
    spark: SparkSession, folder: str, *, allow_missing: bool = False
) -> Sources:
    """Open the Parquet extracts in ``folder``, falling back to vendor CSV files if there are none.

    With CSV files, ``spark.rollbook.source.url`` configures the SIS database connection, and
    ``spark.rollbook.relation.{extract}`` sets the table or view to read for each extract.
    """
    if FileSystem(spark, folder).last_match(folder, "*.parquet"):
        return LandedSources(spark, folder, allow_missing=allow_missing)
    if not get_conf_by_prefix(spark, DATABASE_CONF):
        return LiveSources(spark, folder)
    database = Database.from_conf(spark, DATABASE_CONF)
    relations = get_conf_by_prefix(spark, RELATIONS_CONF)
    return LiveSources(spark, folder, StudentSystem(spark, database, relations))
