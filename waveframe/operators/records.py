"""Filter records and resolve their lead names and output file names.

The catalog and the naming rules grow with the data, so no join here forces them to be broadcast.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, concat, count, count_distinct, lit, max_by

from waveframe.functions.columns import explode_lead_numbers
from waveframe.model import BEAT_WIDTH, RECORD_KEYS, SERIES_KEYS, UNNAMED_LEAD
from waveframe.operators.joins import bloom_prefilter


def filter_records(df: DataFrame, records: DataFrame) -> DataFrame:
    """Return the rows of ``df`` whose ``record_id`` appears in ``records``."""
    return df.join(records.select(RECORD_KEYS), RECORD_KEYS, "left_semi")


def prefilter_records(df: DataFrame, records: DataFrame) -> DataFrame:
    """Approximate :func:`filter_records` at scan time, before any shuffle. False-positive records are kept in full."""
    return bloom_prefilter(df, records, "record_id")


def get_valid_sample_rates(catalog: DataFrame) -> DataFrame:
    """Return the ``sample_rate_hz`` of each catalog record whose rate is positive."""
    return catalog.filter("sample_rate_hz > 0").select("record_id", "sample_rate_hz")


def resolve_lead_names(lead_map: DataFrame) -> DataFrame:
    """Return each lead's highest-priority ``lead_name`` and its number of distinct candidate names (``n_names``)."""
    return lead_map.groupBy(SERIES_KEYS).agg(
        max_by("lead_name", "priority").alias("lead_name"),
        count_distinct("lead_name").alias("n_names"),
    )


def with_lead_names(df: DataFrame, lead_map: DataFrame) -> DataFrame:
    """Add ``lead_name`` by joining on record and lead number."""
    lead_names = resolve_lead_names(lead_map).drop("n_names")
    return df.join(lead_names, SERIES_KEYS, "left").fillna({"lead_name": UNNAMED_LEAD})


def describe_leads(
    records: DataFrame, lead_map: DataFrame, width: int = BEAT_WIDTH
) -> DataFrame:
    """Return one row per record and lead with its name, file names and a flag for duplicate names within the record."""
    leads = (
        records.select(RECORD_KEYS)
        .distinct()
        .select("record_id", explode_lead_numbers())
    )
    named_leads = leads.join(resolve_lead_names(lead_map), SERIES_KEYS, "left").fillna(
        {"lead_name": UNNAMED_LEAD, "n_names": 0}
    )
    lead_name = col("lead_name")
    return named_leads.withColumns(
        {
            "signal_file": signal_file_name(lead_name, width),
            "beat_file": beat_file_name(lead_name, width),
            "name_clash": count("*").over(Window.partitionBy("record_id", "lead_name"))
            > 1,
        }
    )


def signal_file_name(lead_name: Column, width: int) -> Column:
    """Build the signal file name, for example ``100_MLII_2114.csv``."""
    return concat(
        col("record_id").cast("string"), lit("_"), lead_name, lit(f"_{width}.csv")
    )


def beat_file_name(lead_name: Column, width: int) -> Column:
    """Build the beat file name, for example ``100_MLII__RR_2114.csv``."""
    return concat(
        col("record_id").cast("string"), lit("_"), lead_name, lit(f"__RR_{width}.csv")
    )
