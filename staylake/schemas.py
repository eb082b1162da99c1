"""Declared schemas of the raw inputs and of the five warehouse tables.

Raw tables are read by column name with these types, never inferred.  The
warehouse specs drive casting, DDL, quality checks and typed CSV reads.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import StructType

RAW_SCHEMAS: dict[str, str] = {
    "neighbourhoods": "neighbourhood string, neighbourhood_group string",
    "listings": (
        "id bigint, name string, description string, last_scraped string, host_id bigint, "
        "host_name string, host_since string, host_is_superhost string, "
        "neighbourhood_cleansed string, neighbourhood_group_cleansed string, city string, "
        "state string, zipcode string, country string, latitude double, longitude double, "
        "property_type string, room_type string, accommodates int, bathrooms double, "
        "bedrooms double, beds double, bed_type string, amenities string, price string, "
        "cleaning_fee string, minimum_nights int, maximum_nights int, number_of_reviews int, "
        "review_scores_rating double, reviews_per_month double"
    ),
    "calendar": "listing_id bigint, date string, available string, price string",
    "reviews": (
        "listing_id bigint, id bigint, date string, reviewer_id bigint, "
        "reviewer_name string, comments string"
    ),
    "calendar_updates": (
        "update_id bigint, listing_id bigint, date string, available string, price string, "
        "scraped_at timestamp, received_at timestamp"
    ),
}


def raw_schema(table: str) -> StructType:
    return StructType.fromDDL(RAW_SCHEMAS[table])


@dataclass(frozen=True)
class Column:
    name: str
    type: str
    required: bool = False
    comment: str = ""
    max_length: int | None = None  # character limit of a varchar column


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    key: tuple[str, ...]
    comment: str = ""
    foreign_keys: tuple[tuple[str, str, str], ...] = field(default_factory=tuple)  # (column, parent, parent column)

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{c.name} {c.type}" for c in self.columns)

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    def column(self, name: str) -> Column:
        return next(c for c in self.columns if c.name == name)


C = Column

DIM_DATE = TableSpec(
    "dim_date",
    (
        C("date_id", "int", True, "yyyymmdd key"),
        C("date", "date", True),
        C("year", "smallint", True),
        C("quarter", "smallint", True),
        C("month", "smallint", True),
        C("month_name", "string", True, max_length=20),
        C("day", "smallint", True),
        C("day_of_week", "smallint", True, "Monday = 1 to Sunday = 7"),
        C("day_name", "string", True, max_length=20),
        C("week_of_year", "smallint", True, "ISO 8601 week number"),
        C("is_weekend", "smallint", True, "1 on Saturday and Sunday"),
    ),
    key=("date_id",),
    comment="One row per distinct valid calendar night",
)

DIM_ROOM_TYPE = TableSpec(
    "dim_room_type",
    (
        C("room_type_id", "int", True, "dense key in code point order"),
        C("room_type", "string", True, max_length=100),
    ),
    key=("room_type_id",),
    comment="Distinct room types of the cleaned listings",
)

DIM_LOCATION = TableSpec(
    "dim_location",
    (
        C("location_id", "int", True, "dense key ordered by area"),
        C("neighbourhood_cleansed", "string", max_length=150),
        C("neighbourhood_group_cleansed", "string", max_length=150),
        C("city", "string", max_length=100),
        C("state", "string", max_length=50),
        C("zipcode", "string", max_length=30),
        C("country", "string", max_length=100),
        C("latitude", "decimal(10,6)"),
        C("longitude", "decimal(10,6)"),
    ),
    key=("location_id",),
    comment="Distinct eight-part addresses with coordinates",
)

DIM_LISTING = TableSpec(
    "dim_listing",
    (
        C("listing_id", "bigint", True),
        C("listing_name", "string"),
        C("host_id", "bigint"),
        C("host_name", "string", max_length=255),
        C("property_type", "string", max_length=100),
        C("room_type_id", "int", True),
        C("location_id", "int", True),
        C("accommodates", "smallint"),
        C("bathrooms", "decimal(5,2)"),
        C("bedrooms", "decimal(5,2)"),
        C("beds", "decimal(5,2)"),
        C("bed_type", "string", max_length=100),
        C("price", "decimal(12,2)", comment="advertised price"),
        C("minimum_nights", "int"),
        C("maximum_nights", "int"),
        C("number_of_reviews", "int", comment="advertised review count"),
        C("actual_review_count", "int", comment="reviews actually received"),
        C("first_review_date", "date"),
        C("last_review_date", "date"),
        C("review_scores_rating", "decimal(5,2)", comment="0 for unrated listings"),
        C("reviews_per_month", "decimal(8,2)"),
    ),
    key=("listing_id",),
    comment="One row per listing",
    foreign_keys=(("room_type_id", "dim_room_type", "room_type_id"),
                  ("location_id", "dim_location", "location_id")),
)

FACT_AVAILABILITY = TableSpec(
    "fact_availability",
    (
        C("listing_id", "bigint", True),
        C("date_id", "int", True),
        C("available_flag", "smallint", True, "1 when the night is open"),
        C("booked_flag", "smallint", True, "1 when the night is not open (estimated booking)"),
        C("price", "decimal(12,2)", True),
        C("estimated_revenue", "decimal(12,2)", True, "booked_flag x price, an estimate"),
    ),
    key=("listing_id", "date_id"),
    comment="One row per listing night",
    foreign_keys=(("listing_id", "dim_listing", "listing_id"),
                  ("date_id", "dim_date", "date_id")),
)

# Dimensions first, then the fact: the order tables are loaded in.
WAREHOUSE_TABLES: tuple[TableSpec, ...] = (DIM_DATE, DIM_ROOM_TYPE, DIM_LOCATION, DIM_LISTING, FACT_AVAILABILITY)
TABLES_BY_NAME = {t.name: t for t in WAREHOUSE_TABLES}

# Fact row rules: each flag is 0 or 1 and they sum to 1.
SMALLINT_MIN, SMALLINT_MAX = -32768, 32767
