"""Per-service layouts: raw columns, their meaning and the loaded table.

The three ride services deliver near-identical monthly files. One cleaning
pipeline serves all of them, driven by a ``ServiceSpec``: which raw column
becomes which table column, how its text is read, which columns are imputed,
dropped or must be positive, and whether bad time text is an error.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# How a raw column is read.
INT = "int"  # integer column, already typed
INT_TEXT = "inttext"  # integer written as text, '1' or '1.0'
DOUBLE = "double"
TEXT = "text"
TIME = "time"  # wall-clock time text, parsed after cleaning

RAW_TYPES = {
    INT: T.LongType(),
    INT_TEXT: T.StringType(),
    DOUBLE: T.DoubleType(),
    TEXT: T.StringType(),
    TIME: T.StringType(),
}

LOADED_TYPES = {
    INT: T.LongType(),
    INT_TEXT: T.LongType(),
    DOUBLE: T.DoubleType(),
    TEXT: T.StringType(),
    TIME: T.TimestampNTZType(),
}

SOURCE_FILE = "source_file"
SOURCE_MONTH = "source_month"
SEASON = "season"


@dataclass(frozen=True)
class Field:
    raw: str
    name: str | None  # table column, None when dropped after the dedup
    kind: str
    optional: bool = False  # an absent column reads as null


@dataclass(frozen=True)
class ServiceSpec:
    service: str
    table: str
    fields: tuple[Field, ...]
    pickup: str  # raw pickup time column
    dropoff: str  # raw dropoff time column
    impute_mode: tuple[str, ...] = ()
    positive: tuple[str, ...] = ()
    strict_times: bool = True
    file_prefix: str = field(default="")

    @property
    def raw_columns(self) -> list[str]:
        return [f.raw for f in self.fields]

    @property
    def required_columns(self) -> list[str]:
        return [f.raw for f in self.fields if not f.optional]

    @property
    def dropped(self) -> list[str]:
        return [f.raw for f in self.fields if f.name is None]

    @property
    def kept(self) -> list[Field]:
        return [f for f in self.fields if f.name is not None]

    def raw_schema(self, with_source_file: bool = True) -> T.StructType:
        cols = [T.StructField(SOURCE_FILE, T.StringType(), False)] if with_source_file else []
        cols += [T.StructField(f.raw, RAW_TYPES[f.kind], True) for f in self.fields]
        return T.StructType(cols)

    def table_schema(self) -> T.StructType:
        cols = [T.StructField(f.name, LOADED_TYPES[f.kind], True) for f in self.kept]
        cols += [
            T.StructField(SEASON, T.StringType(), True),
            T.StructField(SOURCE_MONTH, T.StringType(), True),
        ]
        return T.StructType(cols)

    @property
    def table_columns(self) -> list[str]:
        return self.table_schema().fieldNames()

    def raw_of(self, name: str) -> str:
        for f in self.fields:
            if f.name == name:
                return f.raw
        raise KeyError(name)


GREEN = ServiceSpec(
    service="green",
    table="green_tripdata",
    fields=(
        Field("VendorID", "vendor_id", INT),
        Field("lpep_pickup_datetime", "pickup_time", TIME),
        Field("lpep_dropoff_datetime", "dropoff_time", TIME),
        Field("store_and_fwd_flag", "store_and_fwd_flag", TEXT),
        Field("RatecodeID", "rate_code_id", INT_TEXT),
        Field("PULocationID", "pickup_location_id", INT),
        Field("DOLocationID", "dropoff_location_id", INT),
        Field("passenger_count", "passengers", INT_TEXT),
        Field("trip_distance", "distance", DOUBLE),
        Field("fare_amount", "fare", DOUBLE),
        Field("extra", "extra", DOUBLE),
        Field("mta_tax", "mta_tax", DOUBLE),
        Field("tip_amount", "tip", DOUBLE),
        Field("tolls_amount", "tolls_amount", DOUBLE),
        Field("improvement_surcharge", "improvement_surcharge", DOUBLE),
        Field("total_amount", "total_amount", DOUBLE),
        Field("payment_type", "payment_type", INT),
        Field("congestion_surcharge", "congestion_surcharge", DOUBLE),
        Field("trip_type", None, INT_TEXT),
        Field("ehail_fee", None, DOUBLE),
    ),
    pickup="lpep_pickup_datetime",
    dropoff="lpep_dropoff_datetime",
    impute_mode=("RatecodeID",),
    positive=("trip_distance", "fare_amount"),
    strict_times=True,
    file_prefix="green_tripdata_",
)

YELLOW = ServiceSpec(
    service="yellow",
    table="yellow_tripdata",
    fields=(
        Field("VendorID", "vendor_id", INT),
        Field("tpep_pickup_datetime", "pickup_time", TIME),
        Field("tpep_dropoff_datetime", "dropoff_time", TIME),
        Field("passenger_count", "passengers", INT_TEXT),
        Field("trip_distance", "distance", DOUBLE),
        Field("RatecodeID", "rate_code_id", INT_TEXT),
        Field("store_and_fwd_flag", "store_and_fwd_flag", TEXT),
        Field("PULocationID", "pickup_location_id", INT),
        Field("DOLocationID", "dropoff_location_id", INT),
        Field("payment_type", "payment_type", INT),
        Field("fare_amount", "fare", DOUBLE),
        Field("extra", "extra", DOUBLE),
        Field("mta_tax", "mta_tax", DOUBLE),
        Field("tip_amount", "tip", DOUBLE),
        Field("tolls_amount", "tolls_amount", DOUBLE),
        Field("improvement_surcharge", "improvement_surcharge", DOUBLE),
        Field("total_amount", "total_amount", DOUBLE),
        Field("congestion_surcharge", "congestion_surcharge", DOUBLE),
        Field("airport_fee", "airport_fee", DOUBLE, optional=True),
    ),
    pickup="tpep_pickup_datetime",
    dropoff="tpep_dropoff_datetime",
    impute_mode=("RatecodeID",),
    positive=("trip_distance", "fare_amount"),
    strict_times=True,
    file_prefix="yellow_tripdata_",
)

FHV = ServiceSpec(
    service="fhv",
    table="fhv_tripdata",
    fields=(
        Field("dispatching_base_num", "dispatching_base_id", TEXT),
        Field("pickup_datetime", "pickup_time", TIME),
        Field("dropOff_datetime", "dropoff_time", TIME),
        Field("PUlocationID", "pickup_location_id", INT),
        Field("DOlocationID", "dropoff_location_id", INT),
        Field("Affiliated_base_number", "affiliated_base_id", TEXT),
        Field("SR_Flag", None, TEXT),
    ),
    pickup="pickup_datetime",
    dropoff="dropOff_datetime",
    strict_times=False,
    file_prefix="fhv_tripdata_",
)

SERVICES = {s.service: s for s in (GREEN, YELLOW, FHV)}

# Raw table holding each service's monthly files, and the zone lookup.
RAW_TABLES = {"green": "green_trips_raw", "yellow": "yellow_trips_raw", "fhv": "fhv_trips_raw"}
REDELIVERED_TABLES = {s: f"{s}_redelivered_raw" for s in SERVICES}
ZONE_RAW_TABLE = "zone_lookup_raw"
ZONE_EXTENTS_TABLE = "zone_extents_raw"
ZONE_TABLE = "taxi_zone"

# Zone lookup: raw header -> table column. The service-zone header is
# spelt with a space in some deliveries and with an underscore in others.
ZONE_RENAMES = {
    "LocationID": "location_id",
    "Borough": "borough",
    "Zone": "zone",
    "service zone": "service_zone",
    "service_zone": "service_zone",
}
ZONE_SCHEMA = T.StructType(
    [
        T.StructField("location_id", T.LongType(), True),
        T.StructField("borough", T.StringType(), True),
        T.StructField("zone", T.StringType(), True),
        T.StructField("service_zone", T.StringType(), True),
    ]
)
