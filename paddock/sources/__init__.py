"""Raw entity declarations, typed readers and delivery discovery."""

from paddock.sources.deliveries import DeliveryFolders, LandingTables, MissingEntityError
from paddock.sources.entities import (
    BY_NAME,
    CIRCUITS,
    CONSTRUCTORS,
    DRIVERS,
    ENTITIES,
    LAP_TIMES,
    PIT_STOPS,
    QUALIFYING,
    RACES,
    RESULTS,
    Entity,
    entity,
    race_bucket,
)
from paddock.sources.readers import scan_csv, scan_json, scan_stored_table

__all__ = [
    "BY_NAME", "CIRCUITS", "CONSTRUCTORS", "DRIVERS", "ENTITIES", "LAP_TIMES",
    "PIT_STOPS", "QUALIFYING", "RACES", "RESULTS", "Entity", "entity",
    "race_bucket", "DeliveryFolders", "LandingTables", "MissingEntityError",
    "scan_csv", "scan_json", "scan_stored_table",
]
