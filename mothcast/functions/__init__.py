"""Column expressions. Everything here is a native Spark expression (no Python UDFs)."""
from mothcast.functions.phenology import (
    degree_days,
    dusk_temperature,
    generation,
    iso_week,
    legacy_generation,
)
from mothcast.functions.geo import haversine_km

__all__ = [
    "degree_days", "dusk_temperature", "generation", "iso_week",
    "legacy_generation", "haversine_km",
]
