"""Scan files with custom split sizes without changing the caller's session configuration."""

import re
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from fairweather.functions.expressions import quoted

TASK_BYTES = "spark.sql.files.maxPartitionBytes"
OPEN_COST = "spark.sql.files.openCostInBytes"


def get_conf_bytes(spark: SparkSession, key: str) -> int:
    """Return a size setting in bytes, parsing values such as ``1000``, ``128m`` or ``1GB``."""
    digits, unit = re.fullmatch(
        r"(\d+)([kmgtp]?)b?", spark.conf.get(key).strip().lower()
    ).groups()
    return int(digits) * 1024 ** " kmgtp".index(unit or " ")


def clone_session(
    spark: SparkSession, size_overrides: Mapping[str, int]
) -> SparkSession:
    """Clone the session's configuration, overriding the given sizes and removing the limit on scan partitions."""
    cloned_session = spark.newSession()
    settings = spark.conf.getAll | {
        key: str(size) for key, size in size_overrides.items()
    }
    for key, value in settings.items() - cloned_session.conf.getAll.items():
        cloned_session.conf.set(key, value)
    cloned_session.conf.unset("spark.sql.files.maxPartitionNum")
    return cloned_session


def bind_to_session(spark: SparkSession, scan_df: DataFrame) -> DataFrame:
    """Bind a scan from another session to ``spark``, preserving its split size.

    A scan keeps the split size of the session that created it, while a union belongs to its first input's session.
    """
    empty_df = (
        spark.range(0)
        .where("false")
        .selectExpr(*(f"NULL AS {quoted(name)}" for name in scan_df.columns))
    )
    return empty_df.union(scan_df)


def bind_stream_to_session(spark: SparkSession, stream_df: DataFrame) -> DataFrame:
    """Streaming version of ``bind_to_session``. Uses a temp view, as streams cannot be unioned with static data."""
    view_name = f"fairweather_{uuid.uuid4().hex}"
    stream_df.createGlobalTempView(view_name)
    try:
        return spark.readStream.table(
            f"{quoted(spark.conf.get('spark.sql.globalTempDatabase'))}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
