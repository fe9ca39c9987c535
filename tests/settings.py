"""Spark session settings shared across tests."""

from webvane.operators.lookup import BROADCAST_BYTES_SETTING

NO_BROADCAST_CONF = {
    BROADCAST_BYTES_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
