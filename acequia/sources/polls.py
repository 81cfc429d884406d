"""Parsing of current-weather polls: each device's requests to the weather service and their responses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acequia.functions.parsing import (
    get_json_number,
    parse_json_object,
    get_json_string,
)
from acequia.sources.landing import HTTP_OK, VERDICT_OK

WEATHER_VALUES = ("air_temp", "air_humidity", "description")


def parse_polls(polls: DataFrame, values: Sequence[str] = WEATHER_VALUES) -> DataFrame:
    """Return each poll's outcome and, if it succeeded, the requested `values`. Supports batch and streaming input.

    A field that is missing or has the wrong JSON type becomes null without failing the poll.
    """
    failure_reason = F.when(~F.col("wifi_ok"), "wifi_down").when(
        ~F.col("http_status").eqNullSafe(HTTP_OK), "http_error"
    )
    document = F.col("document")
    outcome = F.coalesce(
        failure_reason, F.when(document.isNull(), "json_error"), F.lit(VERDICT_OK)
    )
    weather_fields = {
        "air_temp": get_json_number(document, "$.main.temp"),
        "air_humidity": get_json_number(document, "$.main.humidity").try_cast("int"),
        "description": get_json_string(document, "$.weather[0].description"),
    }
    reading = F.struct(
        outcome.alias("outcome"), *(weather_fields[name].alias(name) for name in values)
    )
    # `inline` blocks predicate pushdown; a filter pushed below a plain projection would parse the body again.
    return polls.withColumn(
        "document", F.when(failure_reason.isNull(), parse_json_object(F.col("body")))
    ).select("poll_id", "device_id", "event_time", F.inline(F.array(reading)))
