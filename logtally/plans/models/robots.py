"""Classify clients as bots or humans by their behaviour. The IP address is not used as a feature."""

from math import tau

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    cos,
    count,
    lit,
    log1p,
    lower,
    sin,
    substring_index,
    unix_seconds,
)

from logtally.functions.log_fields import serves_page
from logtally.functions.measures import fraction_where
from logtally.functions.periods import DAY_SECONDS
from logtally.functions.strings import contains_any
from logtally.plans.models import classifier
from logtally.sources.access_log import filter_not_null

# Extensions of the static assets that browsers load with a page, and user agent keywords of automated clients.
STATIC_ASSET_EXTENSIONS = (
    "css",
    "js",
    "woff",
    "woff2",
    "png",
    "jpg",
    "jpeg",
    "gif",
    "svg",
    "ico",
)
BOT_KEYWORDS = (
    "bot",
    "crawl",
    "spider",
    "http",
    "curl",
    "wget",
    "probe",
    "scan",
    "watch",
    "monitor",
)


def build_client_features(log: DataFrame) -> DataFrame:
    """Compute each client's ``hits`` and behavioural features in a single aggregation."""
    share_conditions = {
        "pages": serves_page(),
        "embedded": substring_index("resource", ".", -1).isin(*STATIC_ASSET_EXTENSIONS),
        "robots_file": col("resource") == "/robots.txt",
        "posts": col("method") == "POST",
        "heads": col("method") == "HEAD",
        "refused": col("status").startswith("4"),
        "cached": col("status") == "304",
        "referred": col("referrer").isNotNull(),
        "unreferred": col("referrer").isNull() & col("agent").isNotNull(),
        "signed_in": col("user_name").isNotNull(),
        "tool_agent": contains_any(col("agent"), BOT_KEYWORDS),
    }
    epoch_seconds = unix_seconds("request_time")
    time_of_day = epoch_seconds % DAY_SECONDS * (tau / DAY_SECONDS)
    activity_features = {
        "log_hits": F.log(count("*")),
        "log_pause": log1p((F.max(epoch_seconds) - F.min(epoch_seconds)) / count("*")),
        "day_sine": avg(sin(time_of_day)),
        "day_cosine": avg(cos(time_of_day)),
    }
    return (
        filter_not_null(log, "client_ip")
        .withColumn("agent", lower("agent"))
        .groupBy("client_ip")
        .agg(
            count("*").alias("hits"),
            *(
                fraction_where(condition).alias(name)
                for name, condition in share_conditions.items()
            ),
            *(
                coalesce(value, lit(0.0)).alias(name)
                for name, value in activity_features.items()
            ),
        )
    )


def train_robot_model(features: DataFrame, labels: DataFrame, model_dir: str) -> None:
    """Train the bot classifier on the labelled clients, excluding the holdout set, and save it."""
    label_counts = classifier.count_training_labels(labels, "client_ip", "is_robot")
    feature_cols = features.drop("client_ip", "hits").columns
    examples = features.join(label_counts, "client_ip").select(
        *feature_cols, "yes", "no"
    )
    classifier.train(
        examples,
        VectorAssembler(inputCols=feature_cols, outputCol="features"),
        0.02,
        model_dir,
    )


def score_clients(features: DataFrame, model_dir: str) -> DataFrame:
    """Return each client's hits and its ``robot_score`` from 0 to 1, using the saved model."""
    return classifier.score(features, model_dir, "robot_score").select(
        "client_ip", "hits", "robot_score"
    )
