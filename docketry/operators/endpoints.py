"""Traffic and error metrics per endpoint, computed from parsed log lines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, regexp_replace, try_sum

from docketry.functions.columns import or_default
from docketry.functions.times import HOUR, floor_time

_NUMERIC_SEGMENT = "(?<![^/])[0-9]++(?![^/])"


def endpoint_error_rates(log_lines: DataFrame) -> DataFrame:
    """Aggregate requests, errors and bytes by hour, service, method and endpoint.

    The endpoint is the request path with numeric segments normalized to ``:id``.
    """
    status = col("status")
    endpoint = regexp_replace("path", _NUMERIC_SEGMENT, ":id").alias("endpoint")
    return (
        log_lines.filter("parsed")
        .groupBy(floor_time("ts", HOUR).alias("hour"), "service", "method", endpoint)
        .agg(
            count("*").alias("requests"),
            count_if(status.between(400, 499)).alias("client_errors"),
            count_if(status >= 500).alias("server_errors"),
            count_if(status.isNull()).alias("unanswered"),
            (count_if(status >= 500) / count("*")).alias("error_rate"),
            try_sum(or_default("bytes", 0)).alias("bytes"),
        )
    )
