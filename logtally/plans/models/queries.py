"""Queries that train and apply the models on the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from logtally.plans.models import clusters, forecast, next_page, paths, robots
from logtally.sources.access_log import filter_parsed, read_log
from logtally.sources.scratch import scratch_path, stage
from logtally.sources.tables import read_table

# Training periods; later dates are held out for evaluation.
FORECAST_TRAINING_DAYS = (date(2020, 12, 1), date(2022, 1, 3))
NEXT_PAGE_TRAINING_BEFORE = date(2021, 11, 1)


def robot_client_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labelled clients and return each client's probability of being a bot."""
    features = stage(robots.build_client_features(read_log(spark, data_dir)))
    model_dir = scratch_path(spark, "robot-model")
    robots.train_robot_model(
        features, read_table(spark, data_dir, "client_labels"), model_dir
    )
    return robots.score_clients(features, model_dir)


def probe_path_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labelled requests and return each path's probability of being a vulnerability probe."""
    log = read_log(spark, data_dir)
    model_dir = scratch_path(spark, "probe-model")
    paths.train_probe_model(
        log, read_table(spark, data_dir, "request_labels"), model_dir
    )
    return paths.score_paths(log, model_dir)


def unusual_path_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an anomaly score for each requested path, relative to the successfully served paths."""
    return paths.score_path_anomalies(read_log(spark, data_dir))


def client_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each client to one of five clusters of similar behaviour."""
    return clusters.behaviour_clusters(read_log(spark, data_dir))


def daily_hits_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return four weeks of forecast and actual daily hits per server."""
    return forecast.forecast_hits(read_log(spark, data_dir), *FORECAST_TRAINING_DAYS)


def next_page_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to three prefetch candidates for each page."""
    log = read_log(spark, data_dir)
    return next_page.predict_next_pages(
        filter_parsed(log, col("log_date") < NEXT_PAGE_TRAINING_BEFORE)
    )
