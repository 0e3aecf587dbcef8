"""Route templates such as ``/blog/{slug}/{slug}-{id}.html``, learned from the requested resources.

Parts that look generated are replaced by their form alone. Any other name is compared with its siblings:
the names at the same depth of the same top-level directory, with the same extension. Where there are many,
the name is a placeholder too, unless it draws so much more traffic than they do that it is a landmark. Lastly, even a
few sibling directories become one where the same template lies below each of them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    exp,
    get,
    greatest,
    lit,
    md5,
    posexplode,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from logtally.functions.measures import max_by_weight, hits_and_bytes, sums
from logtally.operators.joins import join_lookup, with_group_totals
from logtally.sources.access_log import filter_not_null
from logtally.sources.scratch import stage

# (pattern, placeholder) pairs for generated IDs, applied in this order.
GENERATED_ID_PATTERNS = (
    (r"\b\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}\b", "{uuid}"),
    (r"\b(?=\d*[a-fA-F])\p{XDigit}{16,}\b", "{hash}"),
    (r"(?<=[/_-])\d+(?=[/._-]|\z)", "{id}"),
    (r"(?<=/)[^/{}.]+(?=-\{id\})", "{slug}"),
)

_EXTENSION = r"(?<=[^.])\.\p{Alnum}{1,5}\z"
_SIBLING_KEYS = ("section", "depth", "ending")


def route_templates(
    log: DataFrame,
    min_siblings: int = 12,
    static_hit_factor: float = 20,
    static_hit_share: float = 0.001,
    min_similar_directories: int = 3,
) -> DataFrame:
    """Aggregate hits, resources and bytes per ``route_template``, with its most requested resource as an example.

    In a group of at least ``min_siblings``, a segment stays static only if it has at least ``static_hit_factor``
    times the group's geometric mean hits and ``static_hit_share`` of the group's total hits. Every row with a
    non-null resource is counted once.
    """
    resources = (
        filter_not_null(log, "resource").groupBy("resource").agg(*hits_and_bytes())
    )
    resources = stage(
        resources.withColumn("shape", _mask_generated_ids(col("resource")))
    )
    segments = stage(_explode_segments(resources.groupBy("shape").agg(*sums("hits"))))
    segment_stats = with_group_totals(
        segments.filter(~col("name").rlike(r"^\.{0,2}\z|\{"))
        .groupBy(*_SIBLING_KEYS, "name")
        .agg(*sums("hits")),
        _SIBLING_KEYS,
        count("*").alias("siblings"),
        greatest(
            exp(avg(F.log("hits"))) * static_hit_factor,
            F.sum("hits") * static_hit_share,
        ).alias("bar"),
    )
    dynamic_segments = segment_stats.filter(
        (col("siblings") >= min_siblings) & (col("hits") < col("bar"))
    )
    placeholder = concat(lit("{slug}"), replace("ending", lit("/"))).alias(
        "placeholder"
    )
    template_segment = struct("depth", coalesce("placeholder", "name").alias("text"))
    templates = (
        join_lookup(
            segments,
            dynamic_segments.select(*_SIBLING_KEYS, "name", placeholder),
            [*_SIBLING_KEYS, "name"],
            "left",
        )
        .groupBy("shape_id")
        .agg(
            array_join(sort_array(collect_list(template_segment))["text"], "/").alias(
                "route_template"
            )
        )
    )
    templates = _merge_similar_directories(stage(templates), min_similar_directories)
    return (
        join_lookup(
            resources.withColumn("shape_id", md5("shape")), templates, ["shape_id"]
        )
        .groupBy("route_template")
        .agg(
            *sums("hits"),
            count("*").alias("resource_count"),
            *sums("total_bytes"),
            max_by_weight("resource", "hits").alias("example_resource"),
        )
    )


def _merge_similar_directories(templates: DataFrame, min_count: int) -> DataFrame:
    """Replace a directory with a placeholder if at least ``min_count`` templates differ only in that directory.

    Their shared suffix must already contain a placeholder. Top-level directories are site sections and are
    never replaced.
    """
    segments, depth = col("names"), col("depth")
    prefix = F.slice(segments, 1, depth)
    suffix = array_join(F.slice(segments, depth + 2, size(segments)), "/")
    directories = (
        templates.select("route_template")
        .distinct()
        .withColumn("names", split("route_template", "/"))
        .select("*", posexplode(segments).alias("depth", "name"))
        .filter(
            (depth > 1)
            & col("name").rlike(r"^(?!\.{1,2}\z)(?:[^{]+|\{slug\})\z")
            & suffix.contains("{")
        )
        .select(
            "route_template", "depth", xxhash64(prefix, suffix).alias("surroundings")
        )
    )
    similar_counts = with_group_totals(
        directories, ["depth", "surroundings"], count("*").alias("alike")
    )
    mergeable = similar_counts.filter(col("alike") >= min_count)
    mergeable = mergeable.groupBy("route_template").agg(
        collect_set(depth).alias("depths")
    )
    merged_segments = transform(
        split("route_template", "/"),
        lambda segment, i: when(array_contains("depths", i), "{slug}").otherwise(
            segment
        ),
    )
    templates = join_lookup(templates, mergeable, ["route_template"], "left")
    return templates.select(
        "shape_id", array_join(merged_segments, "/").alias("route_template")
    )


def _mask_generated_ids(resource: Column) -> Column:
    for pattern, placeholder in GENERATED_ID_PATTERNS:
        resource = regexp_replace(resource, pattern, placeholder)
    return resource


def _explode_segments(masked_paths: DataFrame) -> DataFrame:
    """Explode masked paths into one row per segment. ``ending`` is ``/`` for a directory, else the file extension."""
    segment_names = split("shape", "/")
    segments = masked_paths.select(
        md5("shape").alias("shape_id"),
        "hits",
        get(segment_names, 1).alias("top_name"),
        (size(segment_names) - 1).alias("last_depth"),
        segment_names.alias("names"),
    ).select("*", posexplode("names").alias("depth", "name"))
    is_directory = col("depth") < col("last_depth")
    return segments.select(
        "shape_id",
        "hits",
        "name",
        "depth",
        when(col("depth") > 1, col("top_name")).alias("section"),
        when(is_directory, "/")
        .otherwise(regexp_extract("name", _EXTENSION, 0))
        .alias("ending"),
    )
