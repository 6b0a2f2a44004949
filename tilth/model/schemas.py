"""Table schemas and the relationships between dimension and fact tables."""

from typing import NamedTuple

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

STRING = StringType()
LONG = LongType()
DOUBLE = DoubleType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)
DATE = DateType()
BOOLEAN = BooleanType()


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def as_text(schema: StructType) -> StructType:
    """Return a copy of the schema with every column typed as string."""
    return columns(**dict.fromkeys(schema.names, STRING))


STAR_SCHEMAS = {
    "dim_date": columns(
        date=DATE,
        year=LONG,
        month=LONG,
        month_name=STRING,
        year_month=STRING,
        quarter=STRING,
        week=LONG,
        day_name=STRING,
        is_weekend=BOOLEAN,
        agri_season=STRING,
        period_flag=STRING,
    ),
    "dim_division": columns(
        division_id=STRING,
        division_name=STRING,
        latitude=DOUBLE,
        longitude=DOUBLE,
        agri_intensity=STRING,
        traffic_weight=DOUBLE,
    ),
    "dim_district": columns(
        district_id=STRING,
        district_name=STRING,
        division_id=STRING,
        division_name=STRING,
    ),
    "dim_product": columns(
        product_id=STRING,
        device_model=STRING,
        category=STRING,
        unit_price_bdt=LONG,
        sensors_included=STRING,
    ),
    "dim_customer": columns(
        customer_id=STRING,
        division_name=STRING,
        district_name=STRING,
        farm_size_acres=DOUBLE,
        customer_segment=STRING,
        crop_type=STRING,
        signup_date=DATE,
        acquisition_channel=STRING,
        district_id=STRING,
        division_id=STRING,
    ),
    "fact_sales": columns(
        order_id=STRING,
        date=DATE,
        customer_id=STRING,
        division_id=STRING,
        division_name=STRING,
        district_name=STRING,
        product_id=STRING,
        device_model=STRING,
        channel=STRING,
        quantity=LONG,
        unit_price_bdt=LONG,
        discount_pct=LONG,
        total_amount_bdt=MONEY,
        payment_method=STRING,
    ),
    "fact_web_traffic": columns(
        traffic_id=LONG,
        date=DATE,
        division_id=STRING,
        division_name=STRING,
        channel=STRING,
        device_category=STRING,
        sessions=LONG,
        new_users=LONG,
        total_users=LONG,
        bounce_rate_pct=DOUBLE,
        avg_session_duration_sec=DOUBLE,
        conversions=LONG,
        conversion_rate_pct=DOUBLE,
    ),
    "fact_iot_readings": columns(
        reading_id=LONG,
        device_id=STRING,
        customer_id=STRING,
        date=DATE,
        division_id=STRING,
        division_name=STRING,
        district_name=STRING,
        device_model=STRING,
        soil_moisture_pct=DOUBLE,
        soil_ph=DOUBLE,
        nitrogen_ppm=DOUBLE,
        phosphorus_ppm=DOUBLE,
        potassium_ppm=DOUBLE,
        soil_temp_c=DOUBLE,
        air_humidity_pct=DOUBLE,
        battery_pct=DOUBLE,
        alert_flag=BOOLEAN,
        alert_type=STRING,
    ),
    "fact_support_tickets": columns(
        ticket_id=STRING,
        date=DATE,
        customer_id=STRING,
        division_id=STRING,
        division_name=STRING,
        category=STRING,
        channel=STRING,
        resolution_time_hrs=DOUBLE,
        status=STRING,
        csat_score=LONG,
    ),
}

# Sign-up records use the customer schema without the derived segment and geography id columns.
SIGNUP_SCHEMA = StructType(
    [
        field
        for field in STAR_SCHEMAS["dim_customer"]
        if field.name not in ("customer_segment", "district_id", "division_id")
    ]
)

EXPORT_SCHEMAS = {
    "web_traffic_export": as_text(STAR_SCHEMAS["fact_web_traffic"]),
    "sales_export": as_text(STAR_SCHEMAS["fact_sales"]),
    "customers_export": as_text(SIGNUP_SCHEMA),
}

# The analysts' free-text log of gaps and recommended solutions. Optional; included with the star tables when present.
GAP_LOG = "stakeholder_gap_analysis"

SCHEMAS = {
    **STAR_SCHEMAS,
    **EXPORT_SCHEMAS,
    "export_workbooks": columns(file_name=STRING, content=BinaryType()),
    GAP_LOG: columns(
        area=STRING,
        stakeholder=STRING,
        current_state_gap=STRING,
        recommended_solution=STRING,
        priority=STRING,
        status=STRING,
        expected_impact=STRING,
    ),
}

FACT_TABLES = tuple(name for name in STAR_SCHEMAS if name.startswith("fact_"))

# The date dimension is generated on demand; every other star schema table is an input.
STORED_STAR_TABLES = tuple(name for name in STAR_SCHEMAS if name != "dim_date")


class Relationship(NamedTuple):
    """A dimension's join keys and related facts. Filters propagate from dimension to fact, never between dimensions."""

    keys: tuple[str, ...]
    facts: tuple[str, ...]


RELATIONSHIPS = {
    "dim_date": Relationship(("date",), FACT_TABLES),
    "dim_division": Relationship(("division_id",), FACT_TABLES),
    "dim_product": Relationship(("product_id",), ("fact_sales",)),
    "dim_customer": Relationship(
        ("customer_id",), ("fact_sales", "fact_iot_readings", "fact_support_tickets")
    ),
    # Use a composite join key: orders have no district id, and a district name is unique only within its division.
    "dim_district": Relationship(("district_name", "division_name"), ("fact_sales",)),
}
