"""Reading the delivered raw tables.

Each raw source is a Parquet table ``<data_dir>/<name>.parquet`` whose columns
are the source file's headers. Reads select only the columns a job needs, so
column pruning reaches the Parquet reader.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

# Header names of each raw source, in delivery order.
FLIGHT_MOVES_COLUMNS = (
    "fecha", "hora_utc", "clase_vuelo", "clasificacion_vuelo", "tipo_movimiento", "aeropuerto",
    "origen_destino", "aerolinea_nombre", "aeronave", "pasajeros", "calidad_dato", "archivo",
)
AIRPORT_REGISTRY_COLUMNS = (
    "local", "oaci", "iata", "tipo", "denominacion", "coordenadas", "latitud", "longitud", "elev",
    "uom_elev", "ref", "distancia_ref", "direccion_ref", "condicion", "control", "region", "fir",
    "uso", "trafico", "sna", "concesionado", "provincia", "inhab",
)
RENTAL_LISTINGS_COLUMNS = (
    "fuel_type", "rating", "renter_trips_taken", "review_count", "city", "state_name", "owner_id",
    "rate_daily", "make", "model", "year",
)
STATE_LOOKUP_COLUMNS = ("name", "abbreviation", "label_en")
WEB_HITS_COLUMNS = (
    "fullVisitorId", "channelGrouping", "time", "country", "city", "totalTransactionRevenue",
    "transactions", "timeOnSite", "pageviews", "sessionQualityDim", "date", "visitId", "type",
    "productQuantity", "productPrice", "productRevenue", "productSKU", "v2ProductName",
    "v2ProductCategory", "productVariant", "currencyCode", "itemQuantity", "itemRevenue",
    "transactionId", "pageTitle", "pagePathLevel1", "eCommerceAction_type", "eCommerceAction_step",
    "eCommerceAction_option",
)


def table_path(data_dir: str, name: str) -> str:
    """Location of raw table ``name`` in ``data_dir``."""
    return posixpath.join(data_dir.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str, required: Sequence[str] = ()) -> DataFrame:
    """Read raw table ``name``; fail early when a ``required`` column is missing."""
    df = spark.read.parquet(table_path(data_dir, name))
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"table {name} lacks columns {missing}")
    return df
