"""Spark sessions with size thresholds low enough that a few hundred rows trigger the plans meant for very large sites."""

from pyspark.sql import SparkSession

from wattmend.scaling.limits import BROADCAST_ROWS_SETTING, GROUP_ROWS_SETTING

SESSION_CONFIGS = {
    "regular": {},
    "crowded": {
        GROUP_ROWS_SETTING: "250",
        "spark.sql.session.timeZone": "America/Los_Angeles",
    },
    "salted": {
        GROUP_ROWS_SETTING: "250",
        BROADCAST_ROWS_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.optimizer.windowGroupLimitThreshold": "2",
    },
}


def create_session(spark: SparkSession, config_name: str) -> SparkSession:
    session = spark.newSession()
    for key, value in SESSION_CONFIGS[config_name].items():
        session.conf.set(key, value)
    return session
