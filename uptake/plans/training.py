"""Train models, persist them for reuse and evaluate them on held-out data.

Each job writes tables to a model directory and makes predictions from the persisted model.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, lit, posexplode

from uptake.models import activity, curves, forecast
from uptake.operators.distribution import materialize
from uptake.operators.series import daily_closes
from uptake.sources.tables import Table, replace_table


def backtest_forecast(
    log: DataFrame,
    test_start: date,
    model_dir: str,
    days: int = 7,
    recent_steps: int = forecast.RECENT_STEPS,
) -> DataFrame:
    """Train on the days before `test_start`, forecast from that day and compare with actuals.

    Writes the `model` and `error` tables.
    """
    spark, day = log.sparkSession, col("day")
    closes = materialize(
        daily_closes(log).where(day < test_start + timedelta(days)), "closes"
    )
    model = forecast.fit_forecaster(closes.where(day < test_start), recent_steps)
    model_table = replace_table(model, f"{model_dir}/model")
    scored = forecast.join_actuals(
        forecast.forecast(model_table.read(), test_start, days),
        closes.where(day >= test_start),
    )
    Table(spark, f"{model_dir}/error").replace(forecast.forecast_error(scored))
    return scored


def cluster_usage_curves(countme: DataFrame, model_dir: str, k: int = 4) -> DataFrame:
    """Cluster systems by the shape of their weekly usage curves. Writes the `mean_curves` table."""
    spark = countme.sparkSession
    clustered, centroids = curves.cluster_curves(
        materialize(curves.usage_curves(countme), "curves"), k
    )
    centroid_array = from_json(lit(str(centroids)), "array<array<double>>")
    Table(spark, f"{model_dir}/mean_curves").replace(
        _single_row_df(spark).select(
            posexplode(centroid_array).alias("cluster", "mean_curve")
        )
    )
    return clustered


def estimate_active_users(
    log: DataFrame, test_start: datetime, model_dir: str
) -> DataFrame:
    """Estimate active users for every poll using a model trained on polls before `test_start`.

    Writes the `levels`, `shared` and `error` tables.
    """
    spark = log.sparkSession
    polls = materialize(activity.community_polls(log, test_start), "polls")
    model = activity.fit_activity(polls.where(col("split") == "train"))
    levels = replace_table(model.levels, f"{model_dir}/levels").read()
    shared_params = {"rhythm": lit(model.rhythm), "usual_level": lit(model.usual_level)}
    Table(spark, f"{model_dir}/shared").replace(
        _single_row_df(spark).withColumns(shared_params)
    )
    saved_model = activity.ActivityModel(
        levels, rhythm=model.rhythm, usual_level=model.usual_level
    )
    predictions = activity.estimate_activity(polls, saved_model)
    Table(spark, f"{model_dir}/error").replace(activity.activity_error(predictions))
    return predictions.select("series.*", *predictions.drop("series").columns)


def load_activity_model(spark: SparkSession, model_dir: str) -> activity.ActivityModel:
    """Load the model saved by `estimate_active_users`."""
    shared_params = Table(spark, f"{model_dir}/shared").read().first()
    return activity.ActivityModel(
        Table(spark, f"{model_dir}/levels").read(), **shared_params.asDict()
    )


def _single_row_df(spark: SparkSession) -> DataFrame:
    return spark.range(1, numPartitions=1).select()
