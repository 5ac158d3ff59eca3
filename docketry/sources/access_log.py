"""Parse the services' combined-format access logs into typed rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    get,
    lit,
    split,
    substring_index,
    try_to_timestamp,
    when,
)

from docketry.functions.columns import prevent_pushdown, make_struct

# ADDR - USER [TIME ZONE] "METHOD URL HTTP/n.n" STATUS BYTES "REFERRER" "AGENT"
_COMBINED_LOG_PATTERN = (
    r'\A[^ "]++ - [^ "]++ '
    r"\[\d\d/[A-Z][a-z][a-z]/(?!0000)\d{4}:\d\d:\d\d:\d\d [+-]\d{4}\] "
    r'"[^ "]++ [^ "]++ HTTP/\d\.\d" (?:\d{3}|-) (?:\d++|-) "[^"]*+" "[^"]*+"\z'
)
_TIME_FORMAT = "'['dd/MMM/yyyy:HH:mm:ss Z'] '"

# HTTP method and path pattern per user flow, for the gateway (under /api) and backend services.
_ROUTES = {
    "dashboard": ("GET", "/dashboard|/cases/stats"),
    "browseQueue": ("GET", "/cases"),
    "openCase": ("GET", "/cases/[^/]+|/documents/case/[^/]+"),
    "createCase": ("POST", "/cases|/documents/validate"),
    "changeStatus": ("PATCH", "/cases/[^/]+/status"),
    "addNote": ("POST", "/cases/[^/]+/notes"),
}
_SEARCH_QUERY_PATTERN = r"(?s)\A[^?]*+\?(?:.*&)?q=[^&]"


def parse_access_log(lines: DataFrame) -> DataFrame:
    """Add a ``parsed`` flag and the fields of ``log_line``, which are null for malformed lines.

    The fields are ``client_addr``, ``ts``, ``method``, ``path``, ``status``, ``bytes``,
    ``user_agent`` and the request's user ``flow``. Also supports streaming DataFrames.
    """
    # Validate the format with a single regex match, then extract the fields by splitting.
    line = col("log_line")
    sections = when(line.rlike(_COMBINED_LOG_PATTERN), split(line, '"'))
    prefix, request, response, agent = (
        get("_sections", index) for index in (0, 1, 2, 5)
    )
    timestamp = try_to_timestamp(substring_index(prefix, " ", -3), lit(_TIME_FORMAT))
    timestamped_df = lines.withColumn(
        "_sections", prevent_pushdown(sections)
    ).withColumn("_time", prevent_pushdown(timestamp))

    is_parsed = col("_time").isNotNull()
    token_struct = make_struct(
        client=_token_at(prefix, 1),
        method=_token_at(request, 1),
        url=_token_at(request, 2),
        status=_token_at(response, 2),
        bytes=_token_at(response, 3),
        agent=agent,
    )
    tokens = col("_words")
    path = substring_index(tokens["url"], "?", 1)
    return timestamped_df.withColumn("_words", when(is_parsed, token_struct)).select(
        *lines.columns,
        is_parsed.alias("parsed"),
        tokens["client"].alias("client_addr"),
        col("_time").alias("ts"),
        tokens["method"].alias("method"),
        path.alias("path"),
        _number(tokens["status"], "int").alias("status"),
        _number(tokens["bytes"], "bigint").alias("bytes"),
        tokens["agent"].alias("user_agent"),
        _classify_flow(tokens["method"], path, tokens["url"]).alias("flow"),
    )


def _token_at(text: Column, position: int) -> Column:
    return substring_index(substring_index(text, " ", position), " ", -1)


def _number(token: Column, data_type: str) -> Column:
    return when(token != "-", token.try_cast(data_type))


def _classify_flow(method: Column, path: Column, url: Column) -> Column:
    conditions = {
        flow: (method == route_method) & path.rlike(rf"\A(?:/api)?(?:{path_pattern})\z")
        for flow, (route_method, path_pattern) in _ROUTES.items()
    }
    flow_expr = when(
        conditions["browseQueue"] & url.rlike(_SEARCH_QUERY_PATTERN), "search"
    )
    for flow, condition in conditions.items():
        flow_expr = flow_expr.when(condition, flow)
    return flow_expr
