"""Declarative specs for the six source tables of the buildings database.

Each change topic carries the row images of one source table.  A spec names
the declared fields in the order the source declares them, their logical
kinds, the source's NOT NULL columns, the business key used for upserts, the
event-time column of facts, and the foreign keys.  Every operator in the
package reads these specs instead of hard-coding column lists.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

# Field kinds.  Decoding always yields text; typing maps each kind to a type.
TEXT = "text"
BIGINT = "bigint"
INT = "int"
DOUBLE = "double"
TIMESTAMP = "timestamp"
DATE = "date"

DIMENSION = "dim"
FACT = "fact"


@dataclass(frozen=True)
class Entity:
    name: str
    topic_table: str
    fields: tuple[tuple[str, str], ...]
    not_null: tuple[str, ...]
    model: str
    business_key: str | None = None
    event_time: str | None = None
    measures: tuple[str, ...] = ()
    foreign_keys: tuple[tuple[str, str, str], ...] = field(default=())

    @property
    def field_names(self) -> list[str]:
        return [name for name, _ in self.fields]

    def kind(self, column: str) -> str:
        return dict(self.fields)[column]

    @property
    def merge_key(self) -> str:
        """Key of the silver table: the business key of a dimension, id of a fact."""
        return self.business_key if self.model == DIMENSION else "id"

    @property
    def gate_columns(self) -> list[str]:
        """Columns the quality gate requires: all of a fact's, a dimension's NOT NULL ones."""
        return self.field_names if self.model == FACT else list(self.not_null)


SITES = Entity(
    name="sites",
    topic_table="cdc_sites",
    fields=(
        ("id", BIGINT), ("uuid", TEXT), ("site_id", TEXT), ("site_name", TEXT),
        ("address", TEXT), ("city", TEXT), ("country", TEXT), ("timezone", TEXT),
        ("created_at", TIMESTAMP),
    ),
    not_null=("id", "site_id", "site_name", "created_at"),
    model=DIMENSION,
    business_key="site_id",
)

BUILDINGS = Entity(
    name="buildings",
    topic_table="cdc_buildings",
    fields=(
        ("id", BIGINT), ("uuid", TEXT), ("building_id", TEXT), ("building_name", TEXT),
        ("site_id", TEXT), ("floor_count", INT), ("building_type", TEXT),
        ("created_at", TIMESTAMP),
    ),
    not_null=("id", "building_id", "building_name", "site_id", "created_at"),
    model=DIMENSION,
    business_key="building_id",
    foreign_keys=(("site_id", "sites", "site_id"),),
)

ASSETS = Entity(
    name="assets",
    topic_table="cdc_assets",
    fields=(
        ("id", BIGINT), ("uuid", TEXT), ("asset_id", TEXT), ("asset_name", TEXT),
        ("asset_type", TEXT), ("manufacturer", TEXT), ("installation_date", DATE),
        ("site_id", TEXT), ("parent_asset_id", TEXT), ("created_at", TIMESTAMP),
    ),
    not_null=("id", "asset_id", "asset_name", "asset_type", "site_id", "created_at"),
    model=DIMENSION,
    business_key="asset_id",
    foreign_keys=(("site_id", "sites", "site_id"), ("parent_asset_id", "assets", "asset_id")),
)

SENSORS = Entity(
    name="sensors",
    topic_table="cdc_sensors",
    fields=(
        ("id", BIGINT), ("uuid", TEXT), ("sensor_id", TEXT), ("asset_id", TEXT),
        ("sensor_type", TEXT), ("unit", TEXT), ("installation_date", DATE),
        ("created_at", TIMESTAMP),
    ),
    not_null=("id", "sensor_id", "asset_id", "created_at"),
    model=DIMENSION,
    business_key="sensor_id",
    foreign_keys=(("asset_id", "assets", "asset_id"),),
)

TELEMETRY = Entity(
    name="iot_telemetry",
    topic_table="cdc_telemetry",
    fields=(
        ("id", BIGINT), ("uuid", TEXT), ("timestamp", TIMESTAMP), ("site_id", TEXT),
        ("building_id", TEXT), ("asset_id", TEXT), ("sensor_id", TEXT),
        ("temperature", DOUBLE), ("humidity", DOUBLE), ("pressure", DOUBLE),
        ("vibration", DOUBLE), ("power_consumption", DOUBLE), ("operating_mode", TEXT),
        ("ingested_at", TIMESTAMP),
    ),
    not_null=("id", "timestamp", "site_id", "building_id", "asset_id", "sensor_id", "ingested_at"),
    model=FACT,
    event_time="timestamp",
    measures=("temperature", "humidity", "pressure", "vibration", "power_consumption"),
    foreign_keys=(
        ("site_id", "sites", "site_id"),
        ("building_id", "buildings", "building_id"),
        ("asset_id", "assets", "asset_id"),
        ("sensor_id", "sensors", "sensor_id"),
    ),
)

EVENTS = Entity(
    name="events",
    topic_table="cdc_events",
    fields=(
        ("id", BIGINT), ("uuid", TEXT), ("event_id", TEXT), ("timestamp", TIMESTAMP),
        ("asset_id", TEXT), ("event_type", TEXT), ("severity", TEXT), ("message", TEXT),
        ("ingested_at", TIMESTAMP),
    ),
    not_null=("id", "event_id", "timestamp", "asset_id", "event_type", "severity", "ingested_at"),
    model=FACT,
    business_key="event_id",
    event_time="timestamp",
    foreign_keys=(("asset_id", "assets", "asset_id"),),
)

ENTITIES: dict[str, Entity] = {e.name: e for e in (SITES, BUILDINGS, ASSETS, SENSORS, TELEMETRY, EVENTS)}
# The central plants that supply the buildings: the same rows in topics of their own.
PLANT_ASSETS = replace(ASSETS, name="plant_assets", topic_table="cdc_plant_assets", foreign_keys=(("parent_asset_id", "plant_assets", "asset_id"),))
PLANT_EVENTS = replace(EVENTS, name="plant_events", topic_table="cdc_plant_events", foreign_keys=(("asset_id", "plant_assets", "asset_id"),))
PLANTS: dict[str, Entity] = {e.name: e for e in (PLANT_ASSETS, PLANT_EVENTS)}
DIMENSIONS = ("sites", "buildings", "assets", "sensors")
FACTS = ("iot_telemetry", "events")

# Values the source's CHECK rules allow for events, compared case-sensitively.
EVENT_TYPES = ("Alarm", "Warning", "Fault")
SEVERITIES = ("Low", "Medium", "High")

# The only operating mode that counts as active.
RUNNING = "running"


def entity(name: str) -> Entity:
    """Look an entity up by its source table name; an unknown name is an error."""
    try:
        return (ENTITIES | PLANTS)[name]
    except KeyError:
        raise ValueError(f"unknown entity {name!r}; known: {sorted(ENTITIES | PLANTS)}") from None
