"""Reader for raw JSON responses from the geolocation service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, monotonically_increasing_id

from lurelake.schemas import GEO_RESPONSES

# Maps column names to the service's JSON field names where they differ.
RESPONSE_FIELD_MAP = {
    "query_ip": "query",
    "country_code": "countryCode",
    "as_name": "as",
}


def read_geo_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Read JSON Lines files as ``geo_responses``. Each line is one response or an array of them.

    ``response_id`` is a struct that sorts by file name, line and array position. Unknown fields are
    ignored, lines with invalid JSON are skipped, and non-numeric coordinates become null.
    """
    columns = {
        name: dtype
        for name, dtype in GEO_RESPONSES.columns.items()
        if name != "response_id"
    }
    json_keys = {name: f"`{RESPONSE_FIELD_MAP.get(name, name)}`" for name in columns}
    schema = (
        f"array<struct<{', '.join(f'{key}: string' for key in json_keys.values())}>>"
    )
    lines = spark.read.text(folder).select(
        "_metadata.file_name",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("line_no"),
        from_json("value", schema).alias("answers"),
    )
    return lines.selectExpr("*", "posexplode(answers) AS (place, answer)").selectExpr(
        "struct(file_name, file_block_start, line_no, place) AS response_id",
        *(
            f"try_cast(answer.{json_keys[name]} AS {dtype}) AS {name}"
            for name, dtype in columns.items()
        ),
    )
