"""Loads from delimited files with the headers they are published under."""

from __future__ import annotations

import tempfile

import pyarrow.parquet as pq
import pytest

from tests.conftest import assert_same
from tidepool.jobs import loads as jobs
from tidepool.plans import aviation as av
from tidepool.plans import loads
from tidepool.sources.delimited import write_delimited
from tidepool.sources.tables import MissingColumnsError, read_text_table

MOVEMENT_HEADERS = [
    "Fecha", "Hora UTC", "Clase de Vuelo (todos los vuelos)", "Clasificación Vuelo", "Tipo de Movimiento",
    "Aeropuerto", "Origen / Destino", "Aerolinea Nombre", "Aeronave", "Pasajeros", "Calidad dato",
]
LISTING_HEADERS = [
    "fuelType", "rating", "renterTripsTaken", "reviewCount", "location.city", "location.country",
    "location.latitude", "location.longitude", "location.state", "owner.id", "rate.daily",
    "vehicle.make", "vehicle.model", "vehicle.type", "vehicle.year",
]
# The first word of most of these is made up; the load must not depend on it.
STATE_HEADERS = [
    "Geo Point", "Geo Shape", "Year", "Bureau Code State", "Bureau Name State", "Bureau Area Code",
    "Type", "Bureau postal state abbreviation", "State FIPS Code", "Bureau GNIS Code",
]


# Made up: values that delimited text can easily damage.
HARD_VALUES = ["", " ", "a;b,c", 'a "b"', "\\", "a\nb", "a\r\nb", " é "]


def _publish(spark, source: str, folder: str, table: str, headers: list[str] | None, sep: str, text_column: str = "") -> None:
    """Writes a table as a delimited file, and as Parquet for comparison; its first rows get hard values."""
    rows = pq.read_table(f"{source}/{table}.parquet").to_pandas()
    if text_column:
        rows.loc[: len(HARD_VALUES) - 1, text_column] = HARD_VALUES
    rows.to_parquet(f"{folder}/{table}.parquet", index=False)
    text = read_text_table(spark, folder, table)
    write_delimited(text.toDF(*headers) if headers else text, f"{folder}/{table}.csv", sep=sep)


def test_aviation_load_from_published_files(spark, small, scratch):
    folder = tempfile.mkdtemp(prefix="published-", dir=scratch)
    for table in loads.MOVEMENT_FILES:
        _publish(spark, small, folder, table, [h.upper() for h in MOVEMENT_HEADERS], ";", "aeronave")
    _publish(spark, small, folder, "airport_details", None, ";", "denominacion")
    assert_same(jobs.aviation_load_delimited(spark, folder), loads.AVIATION_LOAD_SQL, folder)
    assert_same(spark.table(loads.AIRPORT_TABLE), av.CLEAN_AIRPORTS_SQL, folder)


def test_rental_load_from_published_files(spark, small, scratch):
    folder = tempfile.mkdtemp(prefix="published-", dir=scratch)
    _publish(spark, small, folder, "rental_listings", LISTING_HEADERS, ",", "vehicle_model")
    _publish(spark, small, folder, "state_georef", STATE_HEADERS, ";", "src_area_code")
    assert_same(jobs.rental_load_delimited(spark, folder), loads.RENTAL_LOAD_SQL, folder)


def test_a_missing_header_stops_the_load(spark, small, scratch):
    folder = tempfile.mkdtemp(prefix="published-", dir=scratch)
    _publish(spark, small, folder, "rental_listings", [*LISTING_HEADERS[:-1], "vehicle.age"], ",")
    with pytest.raises(MissingColumnsError, match="vehicle_year"):
        jobs.rental_load_delimited(spark, folder)
