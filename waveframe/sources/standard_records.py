"""Default record catalog and lead names, taken from the standard dataset of 48 two-lead records."""

from pyspark.sql import DataFrame, SparkSession

from waveframe.sources.tables import SCHEMAS

# Maps each record ID in the dataset to the names of lead 1 and lead 2.
LEAD_NAMES = {
    100: ("MLII", "V5"),
    101: ("MLII", "V1"),
    102: ("MLII", "V2"),
    103: ("MLII", "V2"),
    104: ("MLII", "V2"),
    105: ("MLII", "V1"),
    106: ("MLII", "V1"),
    107: ("MLII", "V1"),
    108: ("MLII", "V1"),
    109: ("MLII", "V1"),
    111: ("MLII", "V1"),
    112: ("MLII", "V1"),
    113: ("MLII", "V1"),
    114: ("V5", "MLII"),
    115: ("MLII", "V1"),
    116: ("MLII", "V1"),
    117: ("MLII", "V2"),
    118: ("MLII", "V1"),
    119: ("MLII", "V1"),
    121: ("MLII", "V1"),
    122: ("MLII", "V1"),
    123: ("MLII", "V5"),
    124: ("MLII", "V4"),
    200: ("MLII", "V1"),
    201: ("MLII", "V1"),
    202: ("MLII", "V1"),
    203: ("MLII", "V1"),
    205: ("MLII", "V1"),
    207: ("MLII", "V1"),
    208: ("MLII", "V1"),
    209: ("MLII", "V1"),
    210: ("MLII", "V1"),
    212: ("MLII", "V1"),
    213: ("MLII", "V1"),
    214: ("MLII", "V1"),
    215: ("MLII", "V1"),
    217: ("MLII", "V1"),
    219: ("MLII", "V1"),
    220: ("MLII", "V1"),
    221: ("MLII", "V1"),
    222: ("MLII", "V1"),
    223: ("MLII", "V1"),
    228: ("MLII", "V1"),
    230: ("MLII", "V1"),
    231: ("MLII", "V1"),
    232: ("MLII", "V1"),
    233: ("MLII", "V1"),
    234: ("MLII", "V1"),
}


def standard_catalog(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [(record_id,) for record_id in LEAD_NAMES], "record_id bigint"
    )


def standard_lead_map(spark: SparkSession) -> DataFrame:
    rows = [
        (record_id, lead_no, name, 0)
        for record_id, names in LEAD_NAMES.items()
        for lead_no, name in enumerate(names, 1)
    ]
    return spark.createDataFrame(rows, SCHEMAS["lead_map"])
