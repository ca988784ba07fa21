"""Department centres and nearest-centre assignment of locations to departments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairweather.functions.expressions import named_columns
from fairweather.operators.columns import derive_columns
from fairweather.operators.coordinates import convert_dms, validate_dms
from fairweather.operators.joins import lookup_join
from fairweather.operators.nearest import NearestSites
from fairweather.rules import ORIGINAL, Rules
from fairweather.sources.tables import read_table


def format_centres(raw_centres: DataFrame, rules: Rules = ORIGINAL) -> DataFrame:
    """Drop the second header from the raw list of centres and replace ``dms`` by decimal ``lat`` and ``lon``."""
    records = raw_centres.where(
        F.col("record_no") > raw_centres.agg(F.min("record_no")).scalar()
    )
    return convert_dms(records, "dms", rules.west_letters).drop("dms")


def filter_usable_centres(centres: DataFrame) -> DataFrame:
    """The centres that have a name and a position. A name listed more than once takes the code of its last record."""
    valid_centres = centres.where(
        "departement <> '' AND lat IS NOT NULL AND lon IS NOT NULL"
    )
    sites = valid_centres.selectExpr(
        "record_no AS centre_no", "lat AS site_lat", "lon AS site_lon", "departement"
    )
    return lookup_join(
        sites,
        centres.withColumnRenamed("dep_num", "depnum"),
        "departement",
        "depnum",
        "record_no",
    )


class DepartmentLookup:
    """Nearest-centre lookup over ``format_centres`` output, loaded once and reusable across tables or batches."""

    def __init__(self, centres: DataFrame, rules: Rules) -> None:
        self.rules = rules
        self._nearest = NearestSites(filter_usable_centres(centres), ["centre_no"])

    @property
    def names(self) -> DataFrame:
        """All ``departement`` names that ``tag`` can assign, including the ``''`` used when there are no centres."""
        return self._nearest.sites.select("departement").union(
            self._nearest.sites.sparkSession.sql("SELECT ''")
        )

    def tag(
        self,
        locations: DataFrame,
        coord_cols: tuple[str, str] = ("lat", "lon"),
        how: str = "left",
    ) -> DataFrame:
        """Add the nearest centre's ``departement`` and ``depnum``, breaking ties by lowest record number."""
        tagged = self._nearest.join(
            locations.drop("departement", "depnum"), coord_cols, how
        )
        if self.rules.fill_unknown:
            tagged = derive_columns(
                tagged,
                departement=f"CASE WHEN {' + '.join(coord_cols)} IS NOT NULL THEN coalesce(departement, '') END",
                depnum="coalesce(depnum, '')",
            )
        return tagged.drop(
            "centre_no", "site_lat", "site_lon", "distance_m", "site_rank"
        )


def filter_located_communes(communes: DataFrame) -> DataFrame:
    """Return communes with valid coordinates, converted to decimal ``lat`` and ``lon``."""
    return validate_dms(communes, "dms").where("status = 'ok'").drop("dms", "status")


def build_confusion_matrix(
    communes: DataFrame, departments: DepartmentLookup
) -> DataFrame:
    """Count communes by actual department and department assigned by nearest centre."""
    ground_truth = (
        filter_located_communes(communes)
        .where("dep_num IS NOT NULL")
        .select("dep_num", "lat", "lon")
    )
    assigned = departments.tag(ground_truth).withColumnRenamed("depnum", "assigned_num")
    return derive_columns(
        assigned.groupBy("dep_num", "assigned_num").agg(
            *named_columns(places="count(*)")
        ),
        share="places / sum(places) OVER (PARTITION BY dep_num)",
        correct="dep_num = assigned_num",
    )


def department_centres(
    spark: SparkSession, data_dir: str, rules: Rules = ORIGINAL
) -> DataFrame:
    """Return the department centres in decimal degrees."""
    # The table has one row per department regardless of data volume, so use a single partition to avoid a shuffle.
    return format_centres(
        read_table(spark, data_dir, "department_coords").coalesce(1), rules
    )


def read_departments(
    spark: SparkSession, data_dir: str, rules: Rules = ORIGINAL
) -> DepartmentLookup:
    """Build a ``DepartmentLookup`` from the source table."""
    return DepartmentLookup(department_centres(spark, data_dir, rules), rules)


def nearest_centroid_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often nearest-centre assignment misclassifies communes, and into which departments."""
    return build_confusion_matrix(
        read_table(spark, data_dir, "commune_coords"), read_departments(spark, data_dir)
    )
