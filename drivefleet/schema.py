"""The store's columns and types.

The store holds one row per drive per day. Its key is (date, model, serial_number),
compared as exact text. Every column a snapshot file may carry is declared up front,
so files from any era line up by name: the identity and location columns plus a raw
and a normalized value for each SMART attribute id 1 to 255.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The snapshot key, in the order rows are compared.
KEY = ["date", "model", "serial_number"]

# A row lacking any of these values is skipped and claims no key.
REQUIRED = ["date", "serial_number", "model", "capacity_bytes", "failure"]

# Columns before the SMART block, with their store types.
BASE_COLUMNS: list[tuple[str, T.DataType]] = [
    ("date", T.StringType()),
    ("serial_number", T.StringType()),
    ("model", T.StringType()),
    ("capacity_bytes", T.LongType()),
    ("failure", T.ShortType()),
    ("datacenter", T.StringType()),
    ("cluster_id", T.StringType()),
    ("vault_id", T.StringType()),
    ("pod_id", T.StringType()),
    ("pod_slot_num", T.StringType()),
    ("is_legacy_format", T.ShortType()),
]

SMART_IDS = list(range(1, 256))


def smart_columns(ids=SMART_IDS) -> list[str]:
    """SMART column names, raw before normalized for each id."""
    return [f"smart_{i}_{kind}" for i in ids for kind in ("raw", "normalized")]


STORE_TYPES: dict[str, T.DataType] = dict(BASE_COLUMNS)
STORE_TYPES.update({c: T.LongType() for c in smart_columns()})

# All store columns in table order (11 + 2 x 255 = 521).
STORE_COLUMNS: list[str] = list(STORE_TYPES)

# Columns stored as integers; their text is converted by `whole_number`.
INTEGER_COLUMNS: list[str] = [c for c, t in STORE_TYPES.items() if not isinstance(t, T.StringType)]

# The partition column derived from `date`.
MONTH = "month"

# The columns carried by the fleet tables this project is usually fed: the base
# columns and the SMART attributes the drive vendors in the fleet report.
FLEET_SMART = [
    "smart_1_raw", "smart_1_normalized", "smart_5_raw", "smart_5_normalized",
    "smart_9_raw", "smart_12_raw", "smart_187_raw", "smart_188_raw", "smart_193_raw",
    "smart_194_raw", "smart_197_raw", "smart_198_raw", "smart_199_raw", "smart_241_raw",
    "smart_242_raw",
]
FLEET_COLUMNS: list[str] = [c for c, _ in BASE_COLUMNS] + FLEET_SMART
FLEET_INTEGER_COLUMNS: list[str] = [c for c in FLEET_COLUMNS if c in INTEGER_COLUMNS]


def store_schema(columns: list[str] | None = None, with_month: bool = True) -> T.StructType:
    """Struct type of the store (all 521 columns unless `columns` is given)."""
    cols = columns or STORE_COLUMNS
    fields = [T.StructField(c, STORE_TYPES[c], True) for c in cols]
    if with_month:
        fields.append(T.StructField(MONTH, T.StringType(), True))
    return T.StructType(fields)
