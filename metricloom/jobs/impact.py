"""Estimate a campaign's impact on feed metrics."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.functions.arrays import explode_options
from metricloom.operators import impact, kpis, series
from metricloom.operators.campaigns import build_campaign_series
from metricloom.operators.filters import filter_date_range
from metricloom.operators.metrics import ACTIVE_POSTS, FEED_KPIS
from metricloom.sources.folders import Folder, materialize
from metricloom.sources.readers import Source, read_feed, read_table
from metricloom.sources.results import write_results

METRICS = ("dau", "views", "likes", "ctr", "active_posts", "new_posts")

# Model -> metrics to fit. 'level' is the default; the others are robustness checks that control
# for organic growth, an anomalous training day, and content growth.
MODELS = {
    "level": METRICS,
    "trend": ("dau", "views", "likes"),
    "trend_repaired": ("dau",),
    "trend_posts": ("views",),
}


def estimate_campaign_impact(
    spark: SparkSession,
    source: Source,
    target: str,
    training: tuple[date, date],
    campaign: tuple[date, date],
    repair_days: Sequence[date] = (),
    confidence: float = impact.CONFIDENCE,
) -> DataFrame:
    """Compare six feed metrics during a campaign with a counterfactual from the training period.

    Both periods are inclusive. 'trend_repaired' imputes each of ``repair_days`` with the mean of
    its neighbours, so imputing the last training day leaks one later day into that fit. Writes
    the ``daily`` effects, ``training_fit`` and ``summary``. Returns ``summary``.
    """
    if not training[0] <= training[1] < campaign[0] <= campaign[1]:
        raise ValueError("the training period must end before the campaign starts")
    metric_series = _build_metric_series(
        read_feed(spark, source), training[0], campaign[1], repair_days
    )
    fitted = materialize(_fit_models(metric_series, _period_days(training)))

    effect_kwargs = {
        "values": "value",
        "covariates": ["posts"],
        "first": (campaign[0] - training[1]).days,
        "confidence": confidence,
    }
    total_cols = ("actual", "predicted", "low", "high", "effect")
    summary = impact.estimate_total_effect(fitted, **effect_kwargs).select(
        "metric",
        "model",
        *total_cols,
        "relative_effect",
        impact.tail_probability().alias("tail_probability"),
        "significant",
        *(
            F.expr(f"{name} / {_period_days(campaign)} AS daily_{name}")
            for name in total_cols
        ),
    )
    tables = {
        "daily": impact.estimate_daily_effects(
            fitted, ["metric", "model"], **effect_kwargs
        ),
        "training_fit": impact.get_in_sample_predictions(
            fitted, ["metric", "model"], "value", confidence
        ),
        "summary": summary,
    }
    return write_results(Folder(spark, target), tables)["summary"]


def check_training_fits(
    spark: SparkSession,
    source: Source,
    target: str,
    by: Sequence[str] = (),
    confidence: float = impact.CONFIDENCE,
) -> DataFrame:
    """Evaluate the in-sample fit of each campaign's level and trend models.

    ``by`` lists event columns to group by, such as ``city_id``; models are fitted per group.
    Writes the daily predictions to ``days``, and each fit's mean residual and share of days outside
    the interval to ``fits``. Returns ``days``.
    """
    feed = read_feed(spark, source).dropna(subset=["time", *by])
    folder = Folder(spark, target)
    campaign_series = build_campaign_series(
        feed, read_table(spark, source, "campaigns"), by, FEED_KPIS
    )
    keys = ["campaign_id", *by]
    long_df = series.unpivot_metrics(
        campaign_series, [*keys, "event_date", "training_days"], list(FEED_KPIS)
    )
    fit_exprs = {
        name: impact.fit_counterfactual("value", trend=name == "trend", traced=True)
        for name in ("level", "trend")
    }
    fitted = long_df.withColumns(fit_exprs).unpivot(
        long_df.columns, list(fit_exprs), "model", "fit"
    )
    model_keys = [*keys, "metric", "model"]
    predictions = (folder / "days").write(
        impact.get_in_sample_predictions(fitted, model_keys, "value", confidence)
    )
    (folder / "fits").write(impact.summarize_fit(predictions, model_keys))
    return predictions


def _build_metric_series(
    feed: DataFrame, first_day: date, last_day: date, repair_days: Sequence[date]
) -> DataFrame:
    """Build daily arrays per metric: ``value``, imputed ``repaired`` and active ``posts``."""
    counts = series.build_daily_series(
        feed, [], {**FEED_KPIS, "active_posts": ACTIVE_POSTS}, first_day, last_day
    )
    daily_df = kpis.with_new_posts(
        counts, filter_date_range(feed, None, last_day)
    ).selectExpr(
        "*", "coalesce(try_divide(likes, views), 0) AS ctr", "active_posts AS posts"
    )
    is_repair_day = F.col("event_date").isin(list(repair_days))
    imputed = F.when(is_repair_day, series.neighbour_mean(["metric"])).otherwise(
        F.col("value")
    )
    long_df = kpis.to_chart_series(daily_df, ["posts"]).withColumn("repaired", imputed)
    return series.pack_series(long_df, ["metric"])


def _fit_models(metric_series: DataFrame, training_days: int) -> DataFrame:
    """Return one fitted row per model and metric, zeroing ``posts`` for models that ignore it."""
    options = ((model, list(metrics)) for model, metrics in MODELS.items())
    pairs = metric_series.select(
        "*", explode_options(options, "model string, metrics array<string>")
    )
    inputs = pairs.filter("array_contains(metrics, metric)").selectExpr(
        "metric",
        "model",
        "event_date",
        f"{training_days} AS training_days",
        "if(model = 'trend_repaired', repaired, value) AS value",
        "if(model = 'trend_posts', posts, array_repeat(0, size(posts))) AS posts",
    )
    level_fit = impact.fit_counterfactual(
        "value", trend=False, covariates=["posts"], traced=True
    )
    trend_fit = impact.fit_counterfactual(
        "value", trend=True, covariates=["posts"], traced=True
    )
    return inputs.withColumn(
        "fit", F.when(F.col("model") == "level", level_fit).otherwise(trend_fit)
    )


def _period_days(period: tuple[date, date]) -> int:
    return (period[1] - period[0]).days + 1
