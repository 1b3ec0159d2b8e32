"""Parse open-data catalog responses, which list each dataset's downloadable resources."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    get,
    isnull,
    lit,
    lower,
    md5,
    posexplode_outer,
    struct,
    transform,
    translate,
    when,
)

RESOURCE_FIELDS = ("url", "format", "created", "name")

# Parse resources individually so that an element of the wrong type does not invalidate the rest.
_BODY_SCHEMA = "array<struct<success: boolean, result: struct<resources: array<string>>, _end: string>>"
_RESOURCE_SCHEMA = ", ".join(f"{field} string" for field in RESOURCE_FIELDS)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_responses(responses: DataFrame) -> DataFrame:
    """Replace ``body`` with ``resources`` and ``problem``, exactly one of which is non-null."""
    # Spark ignores anything after the first JSON value. Wrap the body in an array with a trailing
    # sentinel to verify that it is exactly one well-formed object. The sentinel is the body's own
    # hash, so the body cannot spoof it.
    digest = md5("body")
    wrapped_body = concat(lit("["), "body", lit(', {"_end": "'), digest, lit('"}]'))
    document = get("_parsed", 0)
    sentinel = get("_parsed", 1)
    raw_resources = document["result"]["resources"]
    problem = (
        when(isnull("body") | ~sentinel["_end"].eqNullSafe(digest), "malformed")
        .when(~document["success"].eqNullSafe(True), "unsuccessful")
        .when(raw_resources.isNull(), "no_resource_list")
    )
    resources = transform(
        raw_resources, lambda element: from_json(element, _RESOURCE_SCHEMA)
    )
    # Wrapping the parse in explode stops Spark from repeating it in every pushed-down filter.
    parsed = explode(array(from_json(wrapped_body, _BODY_SCHEMA, _STRICT_JSON_OPTIONS)))
    return (
        responses.withColumn("_parsed", parsed)
        .withColumns(
            {"problem": problem, "resources": when(problem.isNull(), resources)}
        )
        .drop("body", "_parsed")
    )


def is_usable(resource: Column) -> Column:
    """Return whether a resource has a non-empty URL and format."""
    return ((resource["url"] != "") & (resource["format"] != "")).eqNullSafe(True)


def list_resources(responses: DataFrame) -> DataFrame:
    """Explode successful responses into one row per resource, with its position in the list."""
    resource = col("resource")
    # An inner explode would make Spark re-parse every resource to filter out empty arrays.
    exploded = posexplode_outer("resources").alias("position", "resource")
    return (
        parse_responses(responses)
        .select("response_id", "dataset", exploded)
        .filter("position IS NOT NULL")
        .select(
            "response_id",
            "position",
            "dataset",
            "resource.*",
            is_usable(resource).alias("usable"),
        )
    )


def list_failed_responses(responses: DataFrame) -> DataFrame:
    """Return the responses that produced no resource list, with the failure reason."""
    return parse_responses(responses).filter("problem IS NOT NULL").drop("resources")


def get_latest_responses(responses: DataFrame) -> DataFrame:
    """Return the latest response for each dataset.

    With partial aggregation, each task shuffles only one body per dataset.
    """
    latest = F.max(struct("fetched_at", "response_id", "body"))
    return (
        responses.groupBy("dataset")
        .agg(latest.alias("latest"))
        .select("dataset", "latest.*")
    )


def choose_resources(responses: DataFrame) -> DataFrame:
    """Select the resource to download from each dataset's latest response."""
    return choose_resource_per_response(get_latest_responses(responses))


def choose_resource_per_response(responses: DataFrame) -> DataFrame:
    """Select the latest usable resource in each response.

    ``created`` is compared as a string, with null treated as empty. Ties go to the resource listed
    first. ``status`` is ``chosen``, ``no_resource`` or ``catalog_error``.
    """
    chosen = col("best.resource")
    status = (
        when(col("problem").isNotNull(), "catalog_error")
        .when(col("best").isNull(), "no_resource")
        .otherwise("chosen")
    )
    return (
        parse_responses(responses)
        .withColumn("best", array_max(transform("resources", _build_candidate)))
        .select(
            "dataset",
            "response_id",
            "fetched_at",
            status.alias("status"),
            (-col("best.earliness")).alias("position"),
            *(chosen[field].alias(field) for field in ("url", "format", "created")),
            when(chosen.isNotNull(), _to_bronze_name(chosen["name"])).alias(
                "bronze_name"
            ),
        )
    )


def _build_candidate(resource: Column, position: Column) -> Column:
    created = coalesce(resource["created"], lit(""))
    candidate = struct(
        created, (-position).alias("earliness"), resource.alias("resource")
    )
    return when(is_usable(resource), candidate)


def _to_bronze_name(name: Column) -> Column:
    """Convert a remote resource name to a table name, sanitized to prevent path traversal."""
    sanitized = translate(lower(name), " /\\", "___")
    return when(name.rlike("[^.]"), sanitized).otherwise(col("dataset"))
