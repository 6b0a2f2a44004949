"""Reference values, thresholds and the row-level business rules built from them."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tilth.functions.columns import ColumnOrName, column, first_match, map_values
from tilth.functions.numeric import HUNDREDTH, null_if_nan
from tilth.model.schemas import MONEY_TOTAL

# Label for the unfiltered slicer selection and for total rows.
ALL = "All"

# The canonical name of each web traffic channel.
TRAFFIC_CHANNELS = (
    "Web Search",
    "Social Ads",
    "Typed URL",
    "Co-op/NGO Link",
    "SMS Campaign",
    "eNewsletter",
    "Poster QR",
)

# Alternative channel names in the source data, keyed by their capitalised form.
CHANNEL_ALIASES = {"Radio Spot": "Radio"}

# The customer segments, by farm size.
SMALLHOLDER = "Smallholder (<2 acre)"
MEDIUM_FARM = "Medium (2-5 acre)"
LARGE_FARM = "Large (>5 acre)"

# Entry-tier models send no telemetry, and only top-tier models measure nutrients.
ENTRY_TIER = "Entry"
TOP_TIER = "Top"
NUTRIENTS = ("nitrogen_ppm", "phosphorus_ppm", "potassium_ppm")

REPORT_INTERVAL_DAYS = 7

# The plausible range of each sensor, with inclusive bounds.
SENSOR_RANGES = {
    "soil_moisture_pct": (5.0, 95.0),
    "soil_ph": (4.2, 8.5),
    "soil_temp_c": (12.0, 40.0),
    "air_humidity_pct": (25.0, 98.0),
    "battery_pct": (5.0, 100.0),
    "nitrogen_ppm": (5.0, 100.0),
    "phosphorus_ppm": (5.0, 80.0),
    "potassium_ppm": (5.0, 90.0),
}

# Maps each typical soil moisture percentage to the months it applies to.
MOISTURE_TARGETS = {35: (3, 4, 5, 6), 55: (7, 8, 9, 10), 28: (11, 12, 1, 2)}


class AlertRule(NamedTuple):
    """An alert raised when a sensor reads below ``low`` or above ``high``."""

    label: str
    sensor: str
    low: float
    high: float = float("inf")


LOW_BATTERY = AlertRule("Low Battery", "battery_pct", 15.0)
PH_OUT_OF_RANGE = AlertRule("Soil pH Out of Range", "soil_ph", 5.2, 7.8)
MOISTURE_STRESS = AlertRule("Moisture Stress", "soil_moisture_pct", 15.0, 85.0)

# In order of precedence.
ALERT_RULES = (LOW_BATTERY, PH_OUT_OF_RANGE, MOISTURE_STRESS)
NO_ALERT = "None"


def alert_type(rules: tuple[AlertRule, ...] = ALERT_RULES) -> Column:
    """Return the label of the first rule a reading violates. Boundary, null and NaN values never trigger an alert."""
    return first_match(
        [
            (~null_if_nan(rule.sensor).between(rule.low, rule.high), rule.label)
            for rule in rules
        ],
        NO_ALERT,
    )


def farm_segment(acres: ColumnOrName = "farm_size_acres") -> Column:
    """Return the customer segment for a farm size. Both bounds of the medium segment are inclusive."""
    size = null_if_nan(acres)
    return first_match(
        [(size < 2, SMALLHOLDER), (size <= 5, MEDIUM_FARM), (size > 5, LARGE_FARM)]
    )


def moisture_target(date_col: ColumnOrName) -> Column:
    """Return the typical soil moisture for the date's season."""
    return map_values(
        F.month(date_col),
        {month: pct for pct, months in MOISTURE_TARGETS.items() for month in months},
    )


def net_amount(
    quantity: ColumnOrName = "quantity",
    price: ColumnOrName = "unit_price_bdt",
    discount_pct: ColumnOrName = "discount_pct",
) -> Column:
    """Return the order amount after discount. Integer inputs make the result exact to two decimal places."""
    units, unit_price, discount = (
        column(value).cast("decimal(19,0)") for value in (quantity, price, discount_pct)
    )
    return F.try_multiply(units * unit_price, (100 - discount) * HUNDREDTH).try_cast(
        MONEY_TOTAL
    )
