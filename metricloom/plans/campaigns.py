"""Queries that measure the impact of the campaigns in the ``campaigns`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.functions.arrays import array_sum
from metricloom.functions.ratios import snap_to_zero
from metricloom.jobs.impact import check_training_fits, estimate_campaign_impact
from metricloom.operators import campaigns, impact, series
from metricloom.operators.filters import filter_known_city
from metricloom.operators.layout import join_lookup
from metricloom.operators.metrics import (
    ACTIVE_POSTS,
    FEED_KPIS,
    FEED_USERS,
    VIEWS,
    Metrics,
    aggregate_metrics,
)
from metricloom.plans.app_calendar import (
    PRE_CONTEST_PERIOD,
    CONTEST_WEEK,
    HISTORY_DATE_RANGE,
    YESTERDAY,
)
from metricloom.sources.folders import materialize, create_work_folder
from metricloom.sources.readers import Source, read_feed, read_table

_CITY = ["city_id"]
_INTERVAL = ("predicted", "low", "high", "effect")


def campaign_impact_report(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the contest week's effect on six feed metrics using eleven counterfactual models.

    Every metric has a local level model. DAU, views and likes also have a trend model. An extra DAU
    model imputes the outlier day before the contest, and an extra views model uses the number of
    active posts as a covariate.
    """
    output_path = create_work_folder(spark, "campaign-impact").path
    outlier_date = PRE_CONTEST_PERIOD[1]
    summary = estimate_campaign_impact(
        spark,
        source,
        output_path,
        PRE_CONTEST_PERIOD,
        CONTEST_WEEK,
        repair_days=[outlier_date],
    )
    return summary.drop(
        *(name for name in summary.columns if name.startswith("daily_"))
    )


def campaign_top_posts(spark: SparkSession, source: Source) -> DataFrame:
    """Return each campaign's prize winners: its three most liked new posts.

    A post is eligible if its first-ever event falls within the campaign. Ties go to the lowest ID.
    """
    return campaigns.get_top_posts(
        read_feed(spark, source), read_table(spark, source, "campaigns")
    )


def campaign_audience_split(spark: SparkSession, source: Source) -> DataFrame:
    """Break down each campaign's activity by new, returning and already engaged users."""
    campaigns_df = read_table(spark, source, "campaigns")
    return campaigns.segment_campaign_audience(read_feed(spark, source), campaigns_df)


def standardize_series(spark: SparkSession, source: Source) -> DataFrame:
    """Convert each city's daily KPIs to z-scores and back, using pre-contest statistics.

    The scaling parameters are written to a table and read back, as they would be for later
    predictions.
    """
    daily_kpis = materialize(_load_city_kpis(spark, source))
    keys = [*_CITY, "metric"]
    training = daily_kpis.filter(F.col("event_date").between(*PRE_CONTEST_PERIOD))
    scaling_params = create_work_folder(spark, "scaling").write(
        series.fit_scaling(training, keys)
    )
    z_score = series.standardized(F.col("value"))
    return daily_kpis.join(scaling_params, keys).select(
        *daily_kpis.columns,
        "train_mean",
        "train_sd",
        z_score.alias("z_sample"),
        series.standardized(F.col("value"), "population_sd").alias("z_population"),
        F.rint(series.unstandardize(z_score)).cast("bigint").alias("restored"),
    )


def repair_outlier_days(spark: SparkSession, source: Source) -> DataFrame:
    """Impute analyst-flagged outliers in each city's daily KPIs from the adjacent days.

    A flag applies to all cities, but only to the specified metric. Adjacent days contribute their
    original values, even if they are also flagged.
    """
    outlier_days = read_table(spark, source, "outlier_days")
    return series.impute_outliers(_load_city_kpis(spark, source), outlier_days, _CITY)


def impact_input_frame(spark: SparkSession, source: Source) -> DataFrame:
    """Return each city's daily views and two covariates before and during each campaign."""
    feed = read_feed(spark, source)
    periods = campaigns.build_study_periods(
        read_table(spark, source, "campaigns"), min_training_days=1
    )
    metrics = {"views": VIEWS, "active_posts": ACTIVE_POSTS}
    city_daily = campaigns.aggregate_campaign_days(
        filter_known_city(feed), periods, _CITY, metrics
    )
    app_daily = aggregate_metrics(
        periods.cover(feed), ["event_date"], {"app_active_posts": ACTIVE_POSTS}
    )
    return join_lookup(
        city_daily, app_daily, ["event_date"], periods.span_days, "left"
    ).selectExpr(
        "campaign_id",
        *_CITY,
        "event_date",
        "if(event_date < start_date, 'pre', 'post') AS period",
        "datediff(event_date, start_date) AS day_offset",
        *metrics,
        "coalesce(app_active_posts, 0) AS app_active_posts",
    )


def local_level_fit(spark: SparkSession, source: Source) -> DataFrame:
    """Fit a local level model to each city's pre-contest daily views by maximum likelihood.

    ``ratio`` is the signal-to-noise ratio (daily level step variance over noise variance): near 0
    for a stable series, large for a drifting one, and null for a constant one.
    """
    feed = filter_known_city(read_feed(spark, source))
    city_series = series.pack_series(
        series.build_daily_series(feed, _CITY, {"views": VIEWS}, *PRE_CONTEST_PERIOD),
        _CITY,
    )
    fitted = city_series.withColumn("training_days", F.size("views")).select(
        *_CITY,
        array_sum("views", "bigint").alias("total_views"),
        impact.fit_counterfactual("views", trend=False, most_likely=True).alias("fit"),
    )
    return fitted.selectExpr(
        *_CITY,
        "total_views",
        "fit.noise_var",
        "round(try_divide(fit.level_step_var, fit.noise_var), 12) AS ratio",
        "fit.log_likelihood",
        "fit.state[0] AS level",
        "fit.covariance[0][0] AS level_var",
    )


def local_trend_filter(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the level and slope of each city's DAU as of each day with a Kalman filter."""
    feed = filter_known_city(read_feed(spark, source))
    dau_series = series.build_daily_series(
        feed, _CITY, {"dau": FEED_USERS}, *HISTORY_DATE_RANGE
    )
    state_estimates = impact.apply_kalman_filter(
        series.pack_series(dau_series, _CITY), _CITY, "dau"
    )
    return state_estimates.withColumns(
        {name: snap_to_zero(F.col(name)) for name in ("predicted", "level", "slope")}
    )


def impact_local_level(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each campaign's effect on DAU, views and likes per city against a flat baseline.

    ``actual`` and ``predicted`` are summed over the campaign period, and ``low`` and ``high`` bound
    the 95% prediction interval. Campaigns with fewer than 14 training days are skipped.
    """
    return _estimate_kpi_effects(spark, source, trend=False)


def impact_local_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate campaign effects against a local trend baseline to control for organic growth."""
    return _estimate_kpi_effects(spark, source, trend=True)


def impact_with_covariates(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each campaign's effect on views per city, controlling for active posts.

    ``coefficient`` is the change in views per additional active post during the training period.
    """
    campaign_series = _load_campaign_series(
        spark, source, {"views": VIEWS, "posts": ACTIVE_POSTS}
    )
    fit = impact.fit_counterfactual("views", trend=True, covariates=["posts"])
    campaign_post_counts = F.expr("slice(posts, training_days + 1, size(posts))")
    fitted = campaign_series.withColumn("fit", fit)
    return impact.estimate_total_effect(
        fitted, "views", ["posts"], last="running_days"
    ).select(
        "campaign_id",
        *_CITY,
        F.col("actual").cast("bigint"),
        array_sum(campaign_post_counts, "bigint").alias("regressor_total"),
        F.expr("fit.state[2] AS coefficient"),
        *_INTERVAL,
        "significant",
    )


def impact_pointwise(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each campaign's daily and cumulative effect on views per city."""
    campaign_series = _load_campaign_series(spark, source, {"views": VIEWS})
    fitted = campaign_series.withColumn(
        "fit", impact.fit_counterfactual("views", trend=False)
    )
    daily_effects = impact.estimate_daily_effects(
        fitted, ["campaign_id", *_CITY], "views", last="running_days"
    )
    return daily_effects.withColumns(
        {name: F.col(name).cast("bigint") for name in ("actual", "cumulative_actual")}
    )


def impact_training_fit(spark: SparkSession, source: Source) -> DataFrame:
    """Evaluate the in-sample fit of the level and trend models per campaign, city and KPI.

    Predictions are one step ahead. A model's effect estimate may be unreliable if its residuals
    share the same sign or many days fall outside the 95% interval.
    """
    return check_training_fits(
        spark, source, create_work_folder(spark, "training-fit").path, _CITY
    )


def impact_long_term(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each campaign's effect on DAU, views and likes in the weeks after it ends.

    The training trend is extrapolated, so the prediction interval widens each week. Days flagged
    as outliers are excluded from the fit.
    """
    weekly_effects = campaigns.estimate_post_campaign_effects(
        read_feed(spark, source),
        read_table(spark, source, "campaigns"),
        read_table(spark, source, "outlier_days"),
        FEED_KPIS,
        until=YESTERDAY,
    )
    return weekly_effects.selectExpr(
        "campaign_id",
        "metric",
        "week_after",
        "bigint(actual) AS actual",
        *_INTERVAL,
        "significant",
    )


def impact_placebo_check(spark: SparkSession, source: Source) -> DataFrame:
    """Measure each model's false positive rate across cities on pre-campaign placebo periods.

    A well-calibrated model has a ``significant_share`` near 0.05 and a ``relative_bias`` near 0. A
    level model that lags behind a growing metric shows a positive bias.
    """
    placebo_campaigns = campaigns.build_placebo_campaigns(
        read_table(spark, source, "campaigns")
    )
    feed = filter_known_city(read_feed(spark, source))
    campaign_series = campaigns.build_campaign_series(
        feed, placebo_campaigns, _CITY, FEED_KPIS
    )
    unpivoted = series.unpivot_metrics(
        campaign_series,
        ["campaign_id", "training_days", "running_days"],
        list(FEED_KPIS),
    )
    fits = {
        name: impact.fit_counterfactual("value", name == "trend")
        for name in ("level", "trend")
    }
    fitted = unpivoted.withColumns(fits).unpivot(
        unpivoted.columns, list(fits), "model", "fit"
    )
    return (
        impact.estimate_total_effect(fitted, "value", last="running_days")
        .groupBy("campaign_id", "metric", "model")
        .agg(
            F.expr("count(*) AS cities"),
            F.expr("avg(int(significant)) AS significant_share"),
            F.expr("try_divide(sum(effect), sum(predicted)) AS relative_bias"),
        )
    )


def _load_city_kpis(spark: SparkSession, source: Source) -> DataFrame:
    daily_kpis = series.build_daily_series(
        filter_known_city(read_feed(spark, source)),
        _CITY,
        FEED_KPIS,
        *HISTORY_DATE_RANGE,
    )
    unpivoted = series.unpivot_metrics(
        daily_kpis, [*_CITY, "event_date"], list(FEED_KPIS)
    )
    return unpivoted.select(*_CITY, "metric", "event_date", "value")


def _load_campaign_series(
    spark: SparkSession, source: Source, metrics: Metrics
) -> DataFrame:
    feed = filter_known_city(read_feed(spark, source))
    campaigns_df = read_table(spark, source, "campaigns")
    return campaigns.build_campaign_series(feed, campaigns_df, _CITY, metrics)


def _estimate_kpi_effects(
    spark: SparkSession, source: Source, trend: bool
) -> DataFrame:
    keys = ["campaign_id", *_CITY]
    campaign_series = _load_campaign_series(spark, source, FEED_KPIS)
    unpivoted = series.unpivot_metrics(
        campaign_series, [*keys, "training_days", "running_days"], list(FEED_KPIS)
    )
    fitted = unpivoted.withColumn("fit", impact.fit_counterfactual("value", trend))
    return impact.estimate_total_effect(
        fitted, "value", last="running_days"
    ).selectExpr(
        *keys,
        "metric",
        "bigint(actual) AS actual",
        *_INTERVAL,
        "relative_effect",
        "significant",
    )
