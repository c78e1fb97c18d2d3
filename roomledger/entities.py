"""The three source entities of an estate, and their table names in each layer."""

from dataclasses import dataclass

from roomledger.functions.naming import snake_case


@dataclass(frozen=True)
class Entity:
    """A collection in the booking application. Key names match those in its export file."""

    name: str
    log_table: str
    text_keys: tuple[str, ...]
    date_keys: tuple[str, ...]

    @property
    def file_name(self) -> str:
        """File name in an export."""
        return f"{self.name}.jsonl"

    @property
    def raw_table(self) -> str:
        """Table name in a data directory."""
        return f"raw_{self.name}"

    @property
    def raw_relation(self) -> str:
        """Qualified table name in the warehouse's raw layer."""
        return f"raw.{self.name}"

    @property
    def staged_relation(self) -> str:
        """Qualified view or table name in the warehouse's staging layer."""
        return f"staging.stg_{self.name}"

    @property
    def keys(self) -> tuple[str, ...]:
        return self.text_keys + self.date_keys

    @property
    def columns(self) -> list[str]:
        return [snake_case(key) for key in self.keys]

    @property
    def date_columns(self) -> list[str]:
        return [snake_case(key) for key in self.date_keys]

    @property
    def raw_schema(self) -> str:
        """Raw table schema. All columns are strings, so a load preserves values that staging cannot parse."""
        return ", ".join(f"{column} STRING" for column in self.columns)

    @property
    def log_schema(self) -> str:
        """Update log schema: the full document, plus its sequence number and arrival time."""
        return f"update_id BIGINT, logged_at TIMESTAMP_LTZ, {self.raw_schema}"


PROPERTIES = Entity(
    name="properties",
    log_table="property_updates",
    text_keys=("_id", "name", "city"),
    date_keys=("lease_start_date", "lease_end_date", "updatedAt", "deletedAt"),
)
ROOMS = Entity(
    name="rooms",
    log_table="room_updates",
    text_keys=("_id", "propertyId", "room_number", "type"),
    date_keys=("updatedAt", "deletedAt"),
)
TENANCIES = Entity(
    name="tenancies",
    log_table="tenancy_updates",
    text_keys=("_id", "roomId", "tenant_id", "status"),
    date_keys=("checkInDate", "checkOutDate", "updatedAt"),
)
ENTITIES = (PROPERTIES, ROOMS, TENANCIES)
