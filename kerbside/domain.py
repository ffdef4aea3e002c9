"""Keys, column groups and labels for the collision records."""

COLLISION_KEY = ("accident_index",)
VEHICLE_KEY = ("accident_index", "vehicle_reference")
CASUALTY_KEY = ("accident_index", "casualty_reference")
CASE_KEY = ("case_id",)
SCORE_KEY = ("score_id",)

STUDY_YEARS = (2019, 2020, 2021, 2022)
FIRST_HOLDOUT_YEAR = 2022
LOCAL_TIMEZONE = "Europe/London"

SITE_CATEGORIES = (
    "day_of_week",
    "first_road_class",
    "road_type",
    "junction_detail",
    "junction_control",
    "second_road_class",
    "pedestrian_crossing_human_control",
    "pedestrian_crossing_physical_facilities",
    "light_conditions",
    "weather_conditions",
    "road_surface_conditions",
    "special_conditions_at_site",
    "carriageway_hazards",
    "urban_or_rural_area",
)
VEHICLE_CATEGORIES = (
    "vehicle_type",
    "towing_and_articulation",
    "vehicle_manoeuvre",
    "vehicle_location_restricted_lane",
    "junction_location",
    "skidding_and_overturning",
    "hit_object_in_carriageway",
    "vehicle_leaving_carriageway",
    "hit_object_off_carriageway",
    "first_point_of_impact",
    "vehicle_left_hand_drive",
    "propulsion_code",
    "journey_purpose_of_driver",
    "sex_of_driver",
    "age_band_of_driver",
    "driver_imd_decile",
    "driver_home_area_type",
)
CASUALTY_DEMOGRAPHICS = (
    "sex_of_casualty",
    "age_band_of_casualty",
    "casualty_home_area_type",
    "casualty_imd_decile",
)
CASUALTY_CATEGORIES = ("casualty_severity", *CASUALTY_DEMOGRAPHICS)
FEATURE_CATEGORIES = (
    "speed_limit",
    *SITE_CATEGORIES,
    *VEHICLE_CATEGORIES,
    *CASUALTY_DEMOGRAPHICS,
)

VEHICLE_COLUMNS = (
    *VEHICLE_CATEGORIES,
    "engine_capacity_cc",
    "age_of_driver",
    "age_of_vehicle",
    "lsoa_of_driver",
)
CASUALTY_COLUMNS = (*CASUALTY_CATEGORIES, "age_of_casualty", "lsoa_of_casualty")

ENGINE_CAPACITY = "engine_capacity_cc"
LOG_ENGINE_CAPACITY = "log_engine_capacity_cc"
NUMERIC_FEATURES = ("age_of_casualty", "age_of_driver", ENGINE_CAPACITY)
COORDINATES = ("longitude", "latitude")

# Humidity, temperature, rain and wind; then dew point, sun angle, specific humidity, snow, cloud.
MAIN_WEATHER = ("rh2m", "t2m", "prectotcorr", "ws2m")
WEATHER_MEASURES = (*MAIN_WEATHER, "t2mdew", "sza", "qv2m", "snodp", "cloud_amt")

FATAL, SERIOUS, SLIGHT = SEVERITIES = ("Fatal", "Serious", "Slight")
PEDAL_CYCLE = "Pedal cycle"
CAR = "Car"

# Sentinel strings that the source registers use for missing values.
MISSING_MARKERS = (
    "Data missing or out of range",
    "unknown (self reported)",
    "Unknown",
    "Not known",
    "Undefined",
    "-1",
    "Unallocated",
)
# Numeric columns that use -1 for missing values; in other columns -1 is valid.
MINUS_ONE_SENTINEL_COLUMNS = (*NUMERIC_FEATURES, "age_of_vehicle", "speed_limit")

# Ratio of a cyclist's power to a typical car's, used to impute engine capacity for pedal cycles.
CYCLE_ENGINE_RATIO = 0.00065
