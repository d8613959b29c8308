"""Meter and building energy analytics on Apache Spark."""

from loadloom.schemas import HOURLY_LOAD, MINUTE_POWER, UNIT_ENERGY, SeriesColumns
from loadloom.session import build_session

__all__ = [
    "HOURLY_LOAD",
    "MINUTE_POWER",
    "UNIT_ENERGY",
    "SeriesColumns",
    "build_session",
]
