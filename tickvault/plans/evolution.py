"""Landing ticker captures while the exchange changes its schema.

A new payload key first lands in the rescue column, so nothing is lost before anybody has noticed it.
Once the key is declared, later loads write it as a column.  Files landed before stay as they are:
reading them moves the rescued values into the column, so a row looks the same whenever it landed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, MapType, StringType, StructField, StructType

from tickvault.operators import decode
from tickvault.sources import schemas, tables

LANDING_PARTITIONS = ["transaction_date", "symbol"]


def landing_schema(added: Sequence[str] = ()) -> StructType:
    """The ticker landing's columns once the keys in ``added`` have one each."""
    amounts = [StructField(key, schemas.TICKER_QUOTES["price"].dataType) for key in added]
    rescue = StructField(decode.RESCUED, MapType(StringType(), StringType()))
    return StructType([StructField("capture_id", LongType()), *schemas.TICKER_QUOTES.fields, *amounts, rescue])


def _append_new(rows: DataFrame, path: str, schema: StructType) -> None:
    """Append the rows whose capture isn't there yet.  A capture delivered again has the
    same fetch date, so only the dates of the load are looked through."""
    spark = rows.sparkSession
    spark.createDataFrame([], schema).write.mode("ignore").partitionBy(*LANDING_PARTITIONS).parquet(path)
    dates = [r[0] for r in rows.select("transaction_date").distinct().collect()]
    held = tables.read_table(spark, path, schema).where(F.col("transaction_date").isin(dates))
    new = rows.join(held.select("capture_id", "transaction_date"), ["capture_id", "transaction_date"], "left_anti")
    tables.write_table(new.select(*schema.fieldNames()), path, LANDING_PARTITIONS, mode="append")


def land_ticker(responses: DataFrame, landing: str, quarantine: str, added: Sequence[str] = ()) -> None:
    """Land a load of captures with the columns known by now, each capture once.

    Bodies with status 200 that aren't JSON objects go to ``quarantine`` whole."""
    parsed = tables.cut_lineage(decode.ticker_with_rescue(responses, added))  # each payload is parsed once for both tables
    _append_new(parsed.where("not malformed"), landing, landing_schema(added))
    quarantined = StructType([*schemas.RESPONSES.fields, schemas.TICKER_QUOTES["transaction_date"]])
    _append_new(parsed.where("malformed"), quarantine, quarantined)


def read_ticker(spark: SparkSession, landing: str, added: Sequence[str] = ()) -> DataFrame:
    """The whole landing with a column for each key in ``added``, whenever a row landed."""
    return decode.promoted(tables.read_table(spark, landing, landing_schema(added)), added)
