"""Feature set definitions for each experiment."""

from collections.abc import Mapping
from dataclasses import dataclass

from kerbside.domain import ENGINE_CAPACITY, FEATURE_CATEGORIES, NUMERIC_FEATURES
from kerbside.functions.flags import (
    DAYPART_FLAGS,
    DEPRIVATION_FLAGS,
    HAZARD_FLAGS,
    RISK_FLAGS,
)
from kerbside.ml.encoding import Indicator


@dataclass(frozen=True)
class FeatureSet:
    """A model's input columns and how they are encoded as features.

    Attributes:
        quantities: Numeric columns, scaled by their range in the training data.
        logged: Numeric columns whose scaled value is also included log-transformed.
        flags: Binary (0/1) columns, passed through unchanged.
        indicators: Indicators for manually selected category levels.
        one_hot: Categorical columns to one-hot encode, using every level seen in training.
        target_encoded: Categorical columns to replace with their smoothed label rate.
        impute: Whether to impute missing values first. If False, rows must be complete.
        dense_levels: Maximum number of ``one_hot`` levels to encode as separate columns. Above
            this, sparse vectors are used. Every level gets an indicator in either case.
    """

    quantities: tuple[str, ...] = ()
    logged: tuple[str, ...] = ()
    flags: tuple[str, ...] = ()
    indicators: tuple[Indicator, ...] = ()
    one_hot: tuple[str, ...] = ()
    target_encoded: tuple[str, ...] = ()
    impute: bool = False
    dense_levels: int = 256

    def __post_init__(self):
        if overlap := sorted(set(self.one_hot) & set(self.target_encoded)):
            raise ValueError(f"choose either one-hot or target encoding for {overlap}")

    @property
    def categories(self) -> list[str]:
        """The categorical input columns."""
        indicator_cols = [indicator.feature for indicator in self.indicators]
        return list(
            dict.fromkeys([*indicator_cols, *self.one_hot, *self.target_encoded])
        )

    @property
    def inputs(self) -> list[str]:
        """All input columns."""
        return [*self.quantities, *self.flags, *self.categories]


def picked(levels: Mapping[str, str]) -> tuple[Indicator, ...]:
    """Build indicators from a mapping of ``<feature>__<short name>`` to category level."""
    return tuple(
        Indicator(name, name.partition("__")[0], level)
        for name, level in levels.items()
    )


# The levels that best discriminate between slight, serious and fatal injuries.
SEVERITY_FEATURES = FeatureSet(
    quantities=NUMERIC_FEATURES,
    indicators=picked(
        {
            "vehicle_type__goods_7_5_and_over": "Goods 7.5 tonnes mgw and over",
            "vehicle_type__motorcycle_125cc": "Motorcycle 125cc and under",
            "vehicle_type__pedal_cycle": "Pedal cycle",
            "junction_detail__crossroads": "Crossroads",
            "junction_detail__mini_roundabout": "Mini-roundabout",
            "junction_detail__private_drive": "Private drive or entrance",
            "junction_detail__roundabout": "Roundabout",
            "towing_and_articulation__articulated": "Articulated vehicle",
            "casualty_imd_decile__most_deprived": "Most deprived 10%",
            "driver_imd_decile__most_deprived": "Most deprived 10%",
            "driver_imd_decile__least_deprived": "Least deprived 10%",
            "pedestrian_crossing_physical_facilities__central_refuge": "Central refuge",
            "day_of_week__friday": "Friday",
            "day_of_week__tuesday": "Tuesday",
            "time_period__0_4": "0:00 - 4:00",
            "first_road_class__a": "A",
            "first_road_class__c": "C",
            "first_road_class__unclassified": "Unclassified",
            "road_type__slip_road": "Slip road",
            "road_type__one_way_street": "One way street",
            "junction_control__stop_sign": "Stop sign",
            "second_road_class__b": "B",
            "propulsion_code__heavy_oil": "Heavy oil",
        }
    ),
    impute=True,
)

# All levels of the categorical columns that are rarely null, for complete-case analysis.
COMPLETE_SEVERITY_FEATURES = FeatureSet(
    quantities=("age_of_casualty",),
    one_hot=(
        "day_of_week",
        "time_period",
        "first_road_class",
        "road_type",
        "speed_limit",
        "junction_detail",
        "second_road_class",
        "light_conditions",
        "weather_conditions",
        "road_surface_conditions",
        "vehicle_type",
    ),
)

# All levels of every categorical column, plus the district and tens of thousands of home LSOAs.
ALL_LEVEL_FEATURES = FeatureSet(
    one_hot=(
        *FEATURE_CATEGORIES,
        "district_code",
        "lsoa_of_casualty",
        "lsoa_of_driver",
    ),
    dense_levels=0,
)

# The levels that best discriminate serious or fatal injuries from slight ones.
GRIEVOUS_FEATURES = FeatureSet(
    quantities=("age_of_casualty",),
    indicators=picked(
        {
            "day_of_week__saturday": "Saturday",
            "day_of_week__sunday": "Sunday",
            "time_period__0_4": "0:00 - 4:00",
            "first_road_class__b": "B",
            "first_road_class__unclassified": "Unclassified",
            "first_road_class__c": "C",
            "road_type__single_carriageway": "Single carriageway",
            "junction_detail__not_at_junction": "Not at junction or within 20 metres",
            "junction_detail__roundabout": "Roundabout",
            "junction_detail__other_junction": "Other junction",
            "junction_detail__mini_roundabout": "Mini-roundabout",
            "junction_detail__private_drive": "Private drive or entrance",
            "second_road_class__not_at_junction": "Not at junction or within 20 metres",
            "second_road_class__a": "A",
            "second_road_class__b": "B",
            "second_road_class__c": "C",
            "light_conditions__daylight": "Daylight",
            "weather_conditions__fine": "Fine no high winds",
            "weather_conditions__other": "Other",
            "road_surface_conditions__dry": "Dry",
            "vehicle_subtype__bike": "7. Bike",
            "vehicle_subtype__car": "5. Car",
            "vehicle_subtype__motorbike": "6. Motorbike",
            "vehicle_subtype__hgv": "1. HGV",
            "vehicle_type__van": "Van / Goods 3.5 tonnes mgw or under",
            "pedestrian_crossing_physical_facilities__none": (
                "No physical crossing facilities within 50 metres"
            ),
            "pedestrian_crossing_physical_facilities__zebra": "Zebra",
            "pedestrian_crossing_physical_facilities__central_refuge": "Central refuge",
            "pedestrian_crossing_physical_facilities__signal_phase": (
                "Pedestrian phase at traffic signal junction"
            ),
        }
    ),
)

# Less frequent levels associated with a markedly higher or lower rate of serious or fatal injury.
RARE_GRIEVOUS_FEATURES = FeatureSet(
    quantities=("age_of_casualty",),
    indicators=picked(
        {
            "time_period__0_4": "0:00 - 4:00",
            "first_road_class__a": "A",
            "first_road_class__b": "B",
            "road_type__slip_road": "Slip road",
            "road_type__one_way_street": "One way street",
            "road_type__dual_carriageway": "Dual carriageway",
            "road_type__roundabout": "Roundabout",
            "junction_detail__mini_roundabout": "Mini-roundabout",
            "junction_detail__private_drive": "Private drive or entrance",
            "junction_detail__many_arms": "More than 4 arms (not roundabout)",
            "junction_detail__other_junction": "Other junction",
            "junction_detail__slip_road": "Slip road",
            "second_road_class__b": "B",
            "second_road_class__c": "C",
            "light_conditions__lighting_unclear": "Darkness - lighting unclear",
            "light_conditions__unlit": "Darkness - lights unlit",
            "weather_conditions__fine_and_windy": "Fine + high winds",
            "weather_conditions__other": "Other",
            "weather_conditions__raining_and_windy": "Raining + high winds",
            "vehicle_type__goods_7_5_and_over": "Goods 7.5 tonnes mgw and over",
            "vehicle_type__goods_under_7_5": "Goods over 3.5t. and under 7.5t",
            "vehicle_subtype__motorbike": "6. Motorbike",
            "vehicle_subtype__bus": "3. Bus",
            "vehicle_subtype__unknown": "8. Unknown",
            "pedestrian_crossing_physical_facilities__central_refuge": "Central refuge",
            "pedestrian_crossing_physical_facilities__zebra": "Zebra",
            "pedestrian_crossing_physical_facilities__footbridge": "Footbridge or subway",
        }
    ),
)

# The levels that best discriminate fatal from non-fatal injuries.
_FATALITY_LEVELS = {
    "vehicle_type__car": "Car",
    "vehicle_type__pedal_cycle": "Pedal cycle",
    "vehicle_subtype__hgv": "1. HGV",
    "vehicle_subtype__bus": "3. Bus",
    "junction_detail__not_at_junction": "Not at junction or within 20 metres",
    "junction_detail__roundabout": "Roundabout",
    "vehicle_manoeuvre__going_ahead_other": "Going ahead other",
    "season__winter": "winter",
    "first_road_class__a": "A",
    "first_road_class__unclassified": "Unclassified",
    "road_type__dual_carriageway": "Dual carriageway",
    "junction_control__give_way": "Give way or uncontrolled",
    "second_road_class__unclassified": "Unclassified",
    "road_surface_conditions__wet_or_damp": "Wet or damp",
    "propulsion_code__heavy_oil": "Heavy oil",
    "propulsion_code__petrol": "Petrol",
    "propulsion_code__undefined": "Undefined",
    "urban_or_rural_area__rural": "Rural",
    "first_point_of_impact__front": "Front",
}

FATALITY_ONE_HOT_FEATURES = FeatureSet(
    quantities=("age_of_casualty", ENGINE_CAPACITY),
    flags=RISK_FLAGS,
    indicators=picked(
        {
            **_FATALITY_LEVELS,
            "towing_and_articulation__articulated": "Articulated vehicle",
        }
    ),
)

FATALITY_IMPUTED_FEATURES = FeatureSet(
    quantities=("age_of_casualty", ENGINE_CAPACITY),
    logged=(ENGINE_CAPACITY,),
    flags=(*DAYPART_FLAGS, *DEPRIVATION_FLAGS, *HAZARD_FLAGS),
    indicators=picked(_FATALITY_LEVELS),
    impute=True,
)

FATALITY_TARGET_FEATURES = FeatureSet(
    quantities=("age_of_casualty", ENGINE_CAPACITY),
    target_encoded=(
        "vehicle_type",
        "vehicle_subtype",
        "junction_detail",
        "vehicle_manoeuvre",
        "sex_of_driver",
        "casualty_imd_decile",
        "driver_imd_decile",
        "time_period",
        "light_conditions",
        "weather_conditions",
        "season",
        "first_road_class",
        "second_road_class",
        "road_type",
        "speed_limit",
        "junction_control",
        "road_surface_conditions",
        "propulsion_code",
        "urban_or_rural_area",
        "first_point_of_impact",
        "day_of_week",
        "sex_of_casualty",
        "towing_and_articulation",
    ),
)

# Small categorical subsets for measuring how well road or vehicle features explain severity.
_ROAD_CLASSES = ("first_road_class", "second_road_class", "speed_limit")
_ADDED_CATEGORIES = {
    "road": (
        "road_type",
        "towing_and_articulation",
        "pedestrian_crossing_physical_facilities",
    ),
    "vehicle": ("vehicle_type", "light_conditions"),
    "wide": (
        "vehicle_type",
        "light_conditions",
        "road_surface_conditions",
        "junction_detail",
    ),
}
CATEGORY_SUBSETS = {
    name: FeatureSet(one_hot=(*_ROAD_CLASSES, *extra_cols), impute=True)
    for name, extra_cols in _ADDED_CATEGORIES.items()
}

# Engine capacity plus all categorical columns for the road, conditions and counterpart vehicle.
ROAD_AND_VEHICLE_FEATURES = FeatureSet(
    quantities=(ENGINE_CAPACITY,),
    one_hot=(
        *CATEGORY_SUBSETS["wide"].one_hot,
        *_ADDED_CATEGORIES["road"],
        "junction_control",
        "weather_conditions",
        "vehicle_manoeuvre",
        "propulsion_code",
    ),
    impute=True,
)

# Both ages, engine capacity and a few categorical columns, to compare with the selected levels.
QUANTITY_SUBSETS = {
    "engine": FeatureSet(
        NUMERIC_FEATURES, one_hot=("propulsion_code", "vehicle_type"), impute=True
    ),
    "scene": FeatureSet(
        NUMERIC_FEATURES,
        one_hot=("road_type", "light_conditions", "vehicle_type"),
        impute=True,
    ),
    "picked": SEVERITY_FEATURES,
}
