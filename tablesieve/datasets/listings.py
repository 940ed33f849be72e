"""Schema for crawled used-car listings, with 66 string fields per listing."""

from pyspark.sql.types import DateType, StringType, StructField, StructType

from tablesieve.operators.cleaning import CleaningSpec, MeasureSpec

_TEXT = "text"
_QUANTITY = "quantity"
_FLAG = "flag"

# (name, kind) for each listing column, in file order.
_COLUMN_SPECS = (
    ("vin", _TEXT),
    ("back_legroom", _QUANTITY),
    ("bed", _TEXT),
    ("bed_height", _TEXT),
    ("bed_length", _TEXT),
    ("body_type", _TEXT),
    ("cabin", _TEXT),
    ("city", _TEXT),
    ("city_fuel_economy", _QUANTITY),
    ("combined_fuel_economy", _TEXT),
    ("days_on_market", _QUANTITY),
    ("dealer_zip", _TEXT),
    ("description", _TEXT),
    ("engine_cylinders", _TEXT),
    ("engine_displacement", _QUANTITY),
    ("engine_type", _TEXT),
    ("exterior_color", _TEXT),
    ("fleet", _FLAG),
    ("frame_damaged", _FLAG),
    ("franchise_dealer", _FLAG),
    ("franchise_make", _TEXT),
    ("front_legroom", _QUANTITY),
    ("fuel_tank_volume", _QUANTITY),
    ("fuel_type", _TEXT),
    ("has_accidents", _FLAG),
    ("body_height", _QUANTITY),
    ("highway_fuel_economy", _QUANTITY),
    ("horsepower", _QUANTITY),
    ("interior_color", _TEXT),
    ("is_cab", _FLAG),
    ("is_certified", _TEXT),
    ("is_cpo", _TEXT),
    ("is_new", _FLAG),
    ("is_oem_cpo", _TEXT),
    ("latitude", _QUANTITY),
    ("body_length", _QUANTITY),
    ("listed_date", _TEXT),
    ("listing_color", _TEXT),
    ("listing_id", _TEXT),
    ("longitude", _QUANTITY),
    ("picture_url", _TEXT),
    ("major_options", _TEXT),
    ("make_name", _TEXT),
    ("maximum_seating", _QUANTITY),
    ("mileage", _QUANTITY),
    ("model_name", _TEXT),
    ("owner_count", _TEXT),
    ("peak_power", _TEXT),
    ("price", _QUANTITY),
    ("salvage", _FLAG),
    ("savings_amount", _QUANTITY),
    ("seller_rating", _QUANTITY),
    ("seller_id", _TEXT),
    ("seller_name", _TEXT),
    ("theft_title", _FLAG),
    ("peak_torque", _TEXT),
    ("transmission", _TEXT),
    ("transmission_display", _TEXT),
    ("trim_id", _TEXT),
    ("trim_name", _TEXT),
    ("damage_category", _TEXT),
    ("wheel_system", _TEXT),
    ("wheel_system_display", _TEXT),
    ("wheelbase", _QUANTITY),
    ("body_width", _QUANTITY),
    ("model_year", _QUANTITY),
)

KEY = "vin"
RAW_COLUMNS = tuple(name for name, _ in _COLUMN_SPECS)
QUANTITY_COLUMNS = tuple(name for name, kind in _COLUMN_SPECS if kind == _QUANTITY)
FLAG_COLUMNS = tuple(name for name, kind in _COLUMN_SPECS if kind == _FLAG)

# 1-based positions of the columns that cleaning drops or replaces with derived columns.
TEXT_POSITIONS = tuple(
    position
    for position, name in enumerate(RAW_COLUMNS, 1)
    if name not in (*QUANTITY_COLUMNS, *FLAG_COLUMNS)
)

SCHEMA = StructType(
    [
        *(StructField(name, StringType()) for name in RAW_COLUMNS),
        StructField("crawl_date", DateType()),
    ]
)

# Columns that look numeric but are identifiers.
ID_COLUMNS = ("dealer_zip", "listing_id", "seller_id")

# Unit suffixes allowed after a quantity.
UNITS = ("in", "seats", "gal", "RPM")

# Compound columns holding a peak value and the engine speed at which it is reached.
MEASURES = {
    "peak_power": MeasureSpec(" hp @ ", ("power_hp", "power_rpm")),
    "peak_torque": MeasureSpec(" lb-ft @ ", ("torque_lb_ft", "torque_rpm")),
}

# Known levels of the one-hot encoded columns, in output column order.
KNOWN_LEVELS = {
    "body_type": (
        "Minivan",
        "Coupe",
        "Pickup Truck",
        "SUV / Crossover",
        "Hatchback",
        "Wagon",
        "Sedan",
        "Convertible",
        "Van",
    ),
    "fuel_type": (
        "Biodiesel",
        "Gasoline",
        "Electric",
        "Diesel",
        "Flex Fuel Vehicle",
        "Hybrid",
    ),
    "transmission": ("A", "Dual Clutch", "CVT", "M"),
    "wheel_system": ("4WD", "FWD", "RWD", "4X2", "AWD"),
    "wheel_system_display": (
        "Four-Wheel Drive",
        "Front-Wheel Drive",
        "4X2",
        "Rear-Wheel Drive",
        "All-Wheel Drive",
    ),
}

# Known levels of listing_color, which the default cleaning spec excludes.
COLORS = (
    "YELLOW",
    "SILVER",
    "RED",
    "WHITE",
    "BLUE",
    "UNKNOWN",
    "BROWN",
    "ORANGE",
    "PURPLE",
    "BLACK",
    "GREEN",
    "TEAL",
    "GRAY",
    "GOLD",
)

# Default cleaning spec: 28 quantities and flags, 4 measure components and 34 one-hot columns.
CLEANING_SPEC = CleaningSpec(
    QUANTITY_COLUMNS, UNITS, FLAG_COLUMNS, MEASURES, KNOWN_LEVELS
)
