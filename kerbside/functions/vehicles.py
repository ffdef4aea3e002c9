"""Vehicle type classification."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbside.domain import CAR, PEDAL_CYCLE
from kerbside.functions.literals import collection_literal

# Vehicle classes. The numeric prefix sorts them from most to least dangerous to a cyclist.
HGV, AGRICULTURAL, BUS, VAN, MOTOR_CAR, MOTORBIKE, BIKE, UNKNOWN = SUBTYPES = (
    "1. HGV",
    "2. Agricultural vehicle",
    "3. Bus",
    "4. Van",
    "5. Car",
    "6. Motorbike",
    "7. Bike",
    "8. Unknown",
)

# (LIKE pattern, class) pairs matched against the upper-cased vehicle type; the first match wins.
SUBTYPE_PATTERNS = (
    ("VAN / GOODS 3.5 TONNES MGW OR UNDER", VAN),
    ("MINIBUS (8 - 16 PASSENGER SEATS)", VAN),
    ("%GOODS%", HGV),
    ("AGRICULTURAL VEHICLE", AGRICULTURAL),
    ("BUS OR COACH (17 OR MORE PASS SEATS)", BUS),
    ("%CAR%", MOTOR_CAR),
    ("%MOTORCYCLE%", MOTORBIKE),
    ("PEDAL CYCLE", BIKE),
)

# Maps vehicle types whose engine capacity is never recorded to the most similar type that has it.
ENGINE_PROXIES = {
    "Agricultural vehicle": "Goods over 3.5t. and under 7.5t",
    "Goods vehicle - unknown weight": "Goods over 3.5t. and under 7.5t",
    "Electric motorcycle": "Motorcycle 50cc and under",
    "Motorcycle - unknown cc": "Motorcycle 125cc and under",
    "Unknown vehicle type (self rep only)": CAR,
}


def is_pedal_cycle() -> Column:
    """Check whether the decoded ``vehicle_type`` is exactly ``PEDAL_CYCLE``."""
    return F.col("vehicle_type") == PEDAL_CYCLE


def vehicle_subtype(vehicle_type: Column) -> Column:
    """Map a vehicle type to its risk class; null or unmatched types map to ``UNKNOWN``."""
    upper_type = F.upper(vehicle_type)
    matches = [
        F.when(upper_type.like(pattern), subtype)
        for pattern, subtype in SUBTYPE_PATTERNS
    ]
    return F.coalesce(*matches, F.lit(UNKNOWN))


def proxy_vehicle_type(vehicle_type: Column) -> Column:
    """Return the proxy type for imputing engine capacity, defaulting to the type itself."""
    proxies = collection_literal(ENGINE_PROXIES, "map<string,string>")
    return F.coalesce(F.try_element_at(proxies, vehicle_type), vehicle_type)
