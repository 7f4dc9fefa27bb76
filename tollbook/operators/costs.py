"""Where the money goes: cache savings, cost spikes and flat fees spread over days.

All amounts are exact decimals.  Results per series and day hold at most one
row for each day of the calendar, so windows over them stay small however many
facts a day has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollbook.functions.columns import utc_day
from tollbook.operators.merge import collapse_repeated_keys
from tollbook.operators.reports import _range_filter

SUBSCRIPTION = "subscription"
#: Sources whose cost is what a provider billed.
BILLED = ["openai_api", "anthropic_api"]
MONEY = "decimal(22,6)"


def _known(column: str):
    return F.coalesce(F.col(column), F.lit(0))


def cache_savings(facts: DataFrame, prices: DataFrame, start=None, end=None) -> DataFrame:
    """Per provider and model: what cached reads cost less than plain input.

    Only rows that report cached reads count.  The saving is NULL for a model
    without a list price for both, and negative if cached reads cost more.
    """
    rows = _range_filter(facts, start, end, end_inclusive=False).filter(F.col("cached_read_tokens").isNotNull())
    sums = rows.groupBy("provider", "model").agg(
        F.sum(_known("input_tokens")).alias("input_tokens"), F.sum("cached_read_tokens").alias("cached_read_tokens")
    )
    rates = prices.select(
        F.col("model").alias("_listed"), (F.col("input_per_million") - F.col("cache_read_per_million")).alias("_difference")
    )
    # Tokens times a rate per million are millionths of a dollar.
    micro = F.round(F.col("cached_read_tokens").cast("decimal(20,0)") * F.col("_difference"), 0).cast("decimal(38,0)")
    return (
        sums.join(rates, sums["model"] == rates["_listed"], "left")
        .select("provider", "model", "input_tokens", "cached_read_tokens", (micro / F.lit(1_000_000)).cast(MONEY).alias("savings_usd"))
        .orderBy(F.col("savings_usd").desc_nulls_last(), "provider", "model")
    )


def cost_spikes(facts: DataFrame, history: int = 7, factor: int = 3) -> DataFrame:
    """Days on which a (source, model id) cost more than ``factor`` times its mean
    over the ``history`` calendar days before.  Days without rows cost 0; the
    first ``history`` days of a series are not judged."""
    day = F.to_date("window_start")
    daily = (
        facts.filter(F.col("source_system") != SUBSCRIPTION)
        .groupBy("source_system", "model_id", day.alias("day"))
        .agg(F.sum(_known("cost_usd")).cast(MONEY).alias("cost_usd"))
        .withColumn("_day", F.unix_date("day"))
    )
    series = Window.partitionBy("source_system", "model_id")
    before = F.coalesce(F.sum("cost_usd").over(series.orderBy("_day").rangeBetween(-history, -1)), F.lit(0).cast(MONEY))
    judged = daily.select("*", before.alias("_before"), F.min("_day").over(series).alias("_first"))
    spike = (F.col("cost_usd") > 0) & (F.col("cost_usd") * history > F.col("_before") * factor)
    return judged.filter((F.col("_day") - F.col("_first") >= history) & spike).select(
        "source_system", "model_id", "day", "cost_usd", F.round(F.col("_before") / F.lit(history), 6).cast(MONEY).alias("baseline_usd")
    )


def subscription_proration(facts: DataFrame) -> DataFrame:
    """Per day and provider: flat fees spread evenly over their billing period,
    beside the cost and tokens of usage.  The last day of a fee takes the
    remainder of rounding, so its shares add up to the fee."""
    first, after = F.to_date("window_start"), F.to_date("window_end")
    fees = facts.filter((F.col("source_system") == SUBSCRIPTION) & F.col("cost_usd").isNotNull()).select(
        "provider", "cost_usd", first.alias("_first"), F.greatest(F.datediff(after, first), F.lit(1)).alias("_days")
    )
    share = F.round(F.col("cost_usd") / F.col("_days"), 6).cast(MONEY)
    last = F.col("_n") == F.col("_days") - 1
    shares = fees.select("*", F.explode(F.sequence(F.lit(0), F.col("_days") - 1)).alias("_n")).select(
        F.date_add("_first", F.col("_n")).alias("day"),
        "provider",
        F.when(last, F.col("cost_usd") - share * (F.col("_days") - 1)).otherwise(share).cast(MONEY).alias("fee"),
        F.lit(0).cast("decimal(12,6)").alias("usage"),
        F.lit(0).cast("bigint").alias("tokens"),
    )
    usage = facts.filter(F.col("source_system") != SUBSCRIPTION).select(
        first.alias("day"),
        "provider",
        F.lit(0).cast(MONEY).alias("fee"),
        _known("cost_usd").cast("decimal(12,6)").alias("usage"),
        (_known("input_tokens") + _known("output_tokens")).alias("tokens"),
    )
    return shares.unionByName(usage).groupBy("day", "provider").agg(
        F.sum("fee").cast(MONEY).alias("subscription_cost_usd"),
        F.sum("usage").cast(MONEY).alias("usage_cost_usd"),
        F.sum("tokens").alias("usage_tokens"),
    )


def _day_costs(facts: DataFrame) -> DataFrame:
    """One row per key of the facts, with the UTC day that its window starts on."""
    return collapse_repeated_keys(facts).select("source_system", "provider", "model_id", F.to_date(utc_day("window_start")).alias("day"), "cost_usd")


def spend_statement(facts: DataFrame) -> DataFrame:
    """What was spent per month and provider, by who stated it.

    Gateway rows of a day and model that a provider billed are ``covered``:
    the bill contains them, so their cost stands apart from the total.
    Repeated keys count once.
    """
    rows = _day_costs(facts)
    source = F.col("source_system")
    # One row per day and model, however many facts there are.
    billed = rows.filter(source.isin(BILLED) & F.col("cost_usd").isNotNull()).select("day", "model_id").distinct().withColumn("covered", F.lit(True))
    rows = rows.join(billed, ["day", "model_id"], "left")
    part = (
        F.when(source.isin(BILLED), "reported_usd")
        .when(source == "litellm", F.when(F.col("covered"), "covered_usd").otherwise("gateway_usd"))
        .when(source == SUBSCRIPTION, "subscription_usd")
        .otherwise("other_usd")
    )
    spent = ["reported_usd", "gateway_usd", "subscription_usd", "other_usd"]
    total = lambda parts: F.coalesce(F.sum(F.when(F.col("part").isin(parts), F.col("cost_usd"))), F.lit(0)).cast(MONEY)
    months = rows.withColumn("part", part).groupBy(F.trunc("day", "month").alias("month"), "provider")
    sums = months.agg(*[total([name]).alias(name) for name in spent], total(spent).alias("total_usd"), total(["covered_usd"]).alias("covered_usd"))
    return sums.orderBy("month", F.desc("total_usd"))


def allocate_bills(facts: DataFrame, tokens: DataFrame) -> DataFrame:
    """The providers' bills per day and model, shared among users by their tokens.

    ``tokens`` has one row per ``day``, ``model_id`` and ``user``.  Shares are
    cut to six places; the user with most tokens, the first by name among
    equals, gets what the others leave.  A bill without users stays whole in
    one row without a user.
    """
    bills = _day_costs(facts).filter(F.col("source_system").isin(BILLED)).groupBy("day", "model_id").agg(F.sum("cost_usd").cast(MONEY).alias("billed_usd"))
    used = tokens.filter("tokens > 0")
    keys = ["day", "model_id"]
    whole = used.groupBy(*keys).agg(F.sum("tokens").alias("all_tokens"), F.min(F.struct(-F.col("tokens"), "user")).getField("user").alias("largest"))
    shares = bills.filter("billed_usd <> 0").join(whole, keys, "left").join(used, keys, "left")
    # In whole millionths, so that nothing is rounded.
    shares = shares.withColumn("share", F.expr("(CAST(billed_usd * 1000000 AS DECIMAL(18, 0)) * CAST(tokens AS DECIMAL(19, 0))) DIV CAST(all_tokens AS DECIMAL(19, 0))"))
    given = shares.groupBy(*keys).agg(F.sum("share").alias("given"))
    rest = F.when(F.col("user").eqNullSafe(F.col("largest")), F.col("billed_usd") * 1_000_000 - F.coalesce("given", F.lit(0))).otherwise(0)
    allocated = (F.coalesce("share", F.lit(0)) + rest).cast("decimal(22,0)") * F.lit("0.000001").cast("decimal(7,6)")
    return shares.join(given, keys).select(*keys, "user", F.coalesce("tokens", F.lit(0)).alias("tokens"), "billed_usd", allocated.cast(MONEY).alias("allocated_usd"))
