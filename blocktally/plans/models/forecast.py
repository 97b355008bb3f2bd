"""Per-hotspot earnings forecast."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blocktally.functions.times import epoch_to_utc_date
from blocktally.functions.units import scale_units
from blocktally.ledger import Source, open_ledger
from blocktally.ledger.calendar import BlockCalendar
from blocktally.ledger.earnings import sum_rewards_by_gateway
from blocktally.plans.models.learning import fit_predict_ridge, with_feature_vector
from blocktally.storage import checkpoint

LOOKBACK_DAYS = (2, 4, 7, 14, 28)


def hotspot_earnings_forecast(
    spark: SparkSession,
    source: Source,
    *,
    cut: date | None = None,
    horizon_days: int = 14,
) -> DataFrame:
    """Return predicted and actual earnings over the horizon from ``cut``, for hotspots with earlier rewards.

    The cutoff defaults to the latest date with a complete horizon in the ledger. The model is trained on earlier
    weekly cutoffs whose horizons were complete by ``cut``. It predicts earnings as a multiple of the hotspot's
    four-week rate, using features of its recent history, so training samples are comparable across earning levels.
    """
    ledger = open_ledger(spark, source)
    daily_rewards = sum_rewards_by_gateway(
        ledger["rewards"], epoch_to_utc_date().alias("day")
    )
    cutoff = (
        F.expr(f"DATE'{cut}'")
        if cut
        else _default_cutoff(ledger.calendar, horizon_days)
    )
    samples = checkpoint(
        _build_forecast_samples(
            daily_rewards.join(ledger["gateway_inventory"], "address", "left_semi"),
            cutoff,
            horizon_days,
        )
    )
    feature_exprs = [
        *(f"try_divide(rate_{days}, usual_rate)" for days in LOOKBACK_DAYS[:-1]),
        "try_divide(calm_rate, usual_rate)",
        "log(silent_days)",
        "1 / known_days",
    ]
    samples = with_feature_vector(samples, feature_exprs).withColumn(
        "steady", F.col("usual_rate") * horizon_days
    )
    # Clip the label because one-day spikes are unpredictable. Higher earners get more weight, but only
    # logarithmically, so that a single outlier cannot dominate the fit.
    train_df = samples.filter("earlier_by > 0 AND steady > 0").selectExpr(
        "features",
        "least(greatest(outcome / steady, 0), 2) - 1 AS label",
        "log1p(steady) AS weight",
    )
    return fit_predict_ridge(train_df, samples.filter("earlier_by = 0")).selectExpr(
        "address",
        "outcome AS actual_hnt",
        "steady * greatest(1 + prediction, 0) AS predicted_hnt",
    )


def _default_cutoff(calendar: BlockCalendar, horizon_days: int) -> Column:
    """Return the ledger's open (incomplete) day minus the horizon, or the open day itself if history is too short."""
    return F.date_sub(
        calendar.open_day(), horizon_days if calendar.age() > horizon_days else 0
    )


def _build_forecast_samples(
    daily_rewards: DataFrame, cut: Column, horizon_days: int
) -> DataFrame:
    """Build one sample per hotspot and cutoff, with trailing daily rates and the ``outcome`` over the horizon.

    Each day is exploded only to the few cutoffs that use it, so cost is linear rather than quadratic in history length.
    """
    max_lookback = LOOKBACK_DAYS[-1]
    earnings_sql = {
        days: f"if(ago BETWEEN 1 AND {days}, greatest(hnt, 0), 0)"
        for days in LOOKBACK_DAYS
    }
    day_count_sql = {
        days: f"least({days}, greatest(max(age - earlier_by), 1))"
        for days in LOOKBACK_DAYS
    }
    weeks_sql = f"sequence(greatest(before - {horizon_days + max_lookback}, 0) div 7, greatest(before, 0) div 7)"
    return (
        daily_rewards.withColumns(
            {"hnt": scale_units("amount"), "before": F.datediff(cut, "day")}
        )
        .withColumn("age", F.max("before").over(Window.partitionBy("address")))
        .selectExpr(
            "*",
            f"explode(array(0L) || transform({weeks_sql}, week -> {horizon_days} + 7 * week)) AS earlier_by",
        )
        .selectExpr("*", "before - earlier_by AS ago")
        .filter(F.col("ago") > -horizon_days)
        .groupBy("address", "earlier_by")
        .agg(
            F.expr("max(age - earlier_by) AS known_days"),
            F.expr("min(if(ago > 0, ago, NULL)) AS silent_days"),
            *(
                F.expr(
                    f"sum({earnings_sql[days]}) / {day_count_sql[days]} AS rate_{days}"
                )
                for days in LOOKBACK_DAYS[:-1]
            ),
            F.expr(
                f"sum({earnings_sql[max_lookback]}) / {day_count_sql[max_lookback]} AS usual_rate"
            ),
            F.expr(
                f"(sum({earnings_sql[max_lookback]}) - max({earnings_sql[max_lookback]})) / {day_count_sql[max_lookback]} AS calm_rate"
            ),
            scale_units(
                F.expr(f"sum(if(-ago BETWEEN 0 AND {horizon_days - 1}, amount, 0))")
            ).alias("outcome"),
        )
        .filter("known_days > 0")
    )
