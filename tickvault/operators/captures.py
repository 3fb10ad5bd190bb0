"""Health reports over the captured response feeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault.functions import payloads
from tickvault.operators import decode


def _feeds(feeds: dict[str, DataFrame]) -> DataFrame:
    """The feeds stacked with a ``feed`` label column."""
    out = None
    for name, df in feeds.items():
        labelled = df.select(F.lit(name).alias("feed"), *df.columns)
        out = labelled if out is None else out.unionByName(labelled)
    return out


def status_summary(feeds: dict[str, DataFrame]) -> DataFrame:
    """Captures per feed, product, fetch hour and status, and how many successful
    ones had a malformed body.  Re-deliveries collapse in a first aggregate keyed
    by capture id (combined map-side), so the payload is parsed once per copy on
    the executors and never shuffled."""
    rows = _feeds(feeds)
    malformed = (F.col("status_code") == 200) & payloads.fields(F.col("payload")).isNull()
    per_capture = rows.groupBy(
        "feed", "symbol", F.date_trunc("hour", "fetched_at").alias("hour_start"), "status_code", "capture_id"
    ).agg(F.max(malformed).alias("_malformed"))
    return per_capture.groupBy("feed", "symbol", "hour_start", "status_code").agg(
        F.count(F.lit(1)).alias("captures"),
        F.count_if("_malformed").alias("malformed"),
    )


def latency(responses: DataFrame) -> DataFrame:
    """Fetch time minus exchange snapshot time, in milliseconds, per product and
    fetch hour, over successful captures whose time parses."""
    taken = payloads.to_instant(payloads.text_field(F.col("fields"), "time")).alias("_time")
    parsed = decode.successful_captures(responses).select("capture_id", "symbol", "fetched_at", taken)
    ok = decode.distinct_captures(parsed).where(F.col("_time").isNotNull())
    delay = (F.unix_micros("fetched_at") - F.unix_micros("_time")) / 1000.0
    return ok.select("symbol", F.date_trunc("hour", "fetched_at").alias("hour_start"), delay.alias("_ms")).groupBy(
        "symbol", "hour_start"
    ).agg(
        F.count(F.lit(1)).alias("captures"),
        F.avg("_ms").alias("mean_latency_ms"),
        F.max("_ms").alias("max_latency_ms"),
        F.count_if(F.col("_ms") > 1000).alias("over_1s"),
    )


def schema_drift(feeds: dict[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Unknown top-level payload keys per feed and fetch day: how many captures
    carried each key and when it was first seen."""
    out = None
    for name, (df, known) in feeds.items():
        # Keys of a body that is not a JSON object are null and explode to nothing.
        found = F.map_keys("fields").alias("keys")
        parsed = decode.distinct_captures(decode.successful_captures(df).select("capture_id", "fetched_at", found))
        keys = parsed.select(F.lit(name).alias("feed"), "fetched_at", F.explode("keys").alias("unknown_key"))
        keys = keys.where(~F.col("unknown_key").isin(*known))
        out = keys if out is None else out.unionByName(keys)
    return out.groupBy("feed", F.to_date("fetched_at").alias("fetch_date"), "unknown_key").agg(
        F.count(F.lit(1)).alias("captures"),
        F.min("fetched_at").alias("first_seen"),
    )
