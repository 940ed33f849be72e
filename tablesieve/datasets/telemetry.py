"""Schema for security telemetry: one row per machine, labelled with whether malware was detected."""

from pyspark.sql.types import (
    FloatType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tablesieve.operators.columns import Roles
from tablesieve.operators.repairs import RepairRules

_TEXT = StringType()
_INTEGER = LongType()
_FLOAT = FloatType()
_CATEGORICAL = "categorical"
_MODEL_CATEGORICAL = "model categorical"
_NUMERIC = "numeric"
_LABEL = "label"

# (name, type, role) for each column of a telemetry export, in file order.
_COLUMN_SPECS = (
    ("machine_identifier", _TEXT, _CATEGORICAL),
    ("product_name", _TEXT, _CATEGORICAL),
    ("engine_version", _TEXT, _MODEL_CATEGORICAL),
    ("app_version", _TEXT, _MODEL_CATEGORICAL),
    ("av_sig_version", _TEXT, _CATEGORICAL),
    ("is_beta", _INTEGER, _CATEGORICAL),
    ("rtp_state_bitfield", _INTEGER, _CATEGORICAL),
    ("is_sxs_passive_mode", _INTEGER, _CATEGORICAL),
    ("default_browsers_identifier", _INTEGER, _CATEGORICAL),
    ("av_product_states_identifier", _INTEGER, _MODEL_CATEGORICAL),
    ("av_products_installed", _INTEGER, _MODEL_CATEGORICAL),
    ("av_products_enabled", _INTEGER, _CATEGORICAL),
    ("has_tpm", _INTEGER, _CATEGORICAL),
    ("country_identifier", _INTEGER, _CATEGORICAL),
    ("city_identifier", _INTEGER, _CATEGORICAL),
    ("organization_identifier", _INTEGER, _MODEL_CATEGORICAL),
    ("geo_name_identifier", _INTEGER, _MODEL_CATEGORICAL),
    ("locale_english_name_identifier", _INTEGER, _MODEL_CATEGORICAL),
    ("platform", _TEXT, _CATEGORICAL),
    ("processor", _TEXT, _CATEGORICAL),
    ("os_ver", _TEXT, _CATEGORICAL),
    ("os_build", _INTEGER, _MODEL_CATEGORICAL),
    ("os_suite", _INTEGER, _MODEL_CATEGORICAL),
    ("os_platform_sub_release", _TEXT, _MODEL_CATEGORICAL),
    ("os_build_lab", _TEXT, _MODEL_CATEGORICAL),
    ("sku_edition", _TEXT, _MODEL_CATEGORICAL),
    ("is_protected", _INTEGER, _CATEGORICAL),
    ("auto_sample_opt_in", _INTEGER, _CATEGORICAL),
    ("pua_mode", _TEXT, _CATEGORICAL),
    ("s_mode", _INTEGER, _CATEGORICAL),
    ("ie_ver_identifier", _INTEGER, _MODEL_CATEGORICAL),
    ("smart_screen", _TEXT, _MODEL_CATEGORICAL),
    ("firewall", _INTEGER, _CATEGORICAL),
    ("uac_luaenable", _INTEGER, _CATEGORICAL),
    ("census_mdc2_form_factor", _TEXT, _MODEL_CATEGORICAL),
    ("census_device_family", _TEXT, _CATEGORICAL),
    ("census_oem_name_identifier", _INTEGER, _MODEL_CATEGORICAL),
    ("census_oem_model_identifier", _INTEGER, _CATEGORICAL),
    ("census_processor_core_count", _INTEGER, _NUMERIC),
    ("census_processor_manufacturer_identifier", _INTEGER, _CATEGORICAL),
    ("census_processor_model_identifier", _INTEGER, _CATEGORICAL),
    ("census_processor_class", _TEXT, _CATEGORICAL),
    ("census_primary_disk_total_capacity", _INTEGER, _NUMERIC),
    ("census_primary_disk_type_name", _TEXT, _MODEL_CATEGORICAL),
    ("census_system_volume_total_capacity", _INTEGER, _NUMERIC),
    ("census_has_optical_disk_drive", _INTEGER, _CATEGORICAL),
    ("census_total_physical_ram", _INTEGER, _NUMERIC),
    ("census_chassis_type_name", _TEXT, _MODEL_CATEGORICAL),
    ("census_internal_primary_diagonal_display_size_in_inches", _FLOAT, _NUMERIC),
    ("census_internal_primary_display_resolution_horizontal", _INTEGER, _NUMERIC),
    ("census_internal_primary_display_resolution_vertical", _INTEGER, _NUMERIC),
    ("census_power_platform_role_name", _TEXT, _MODEL_CATEGORICAL),
    ("census_internal_battery_type", _TEXT, _CATEGORICAL),
    ("census_internal_battery_number_of_charges", _INTEGER, _NUMERIC),
    ("census_os_version", _TEXT, _MODEL_CATEGORICAL),
    ("census_os_architecture", _TEXT, _CATEGORICAL),
    ("census_os_branch", _TEXT, _MODEL_CATEGORICAL),
    ("census_os_build_number", _INTEGER, _MODEL_CATEGORICAL),
    ("census_os_build_revision", _INTEGER, _MODEL_CATEGORICAL),
    ("census_os_edition", _TEXT, _MODEL_CATEGORICAL),
    ("census_os_sku_name", _TEXT, _MODEL_CATEGORICAL),
    ("census_os_install_type_name", _TEXT, _MODEL_CATEGORICAL),
    ("census_os_install_language_identifier", _INTEGER, _MODEL_CATEGORICAL),
    ("census_os_ui_locale_identifier", _INTEGER, _MODEL_CATEGORICAL),
    ("census_os_wu_auto_update_options_name", _TEXT, _MODEL_CATEGORICAL),
    ("census_is_portable_operating_system", _INTEGER, _CATEGORICAL),
    ("census_genuine_state_name", _TEXT, _CATEGORICAL),
    ("census_activation_channel", _TEXT, _MODEL_CATEGORICAL),
    ("census_is_flighting_internal", _INTEGER, _CATEGORICAL),
    ("census_is_flights_disabled", _INTEGER, _CATEGORICAL),
    ("census_flight_ring", _TEXT, _CATEGORICAL),
    ("census_threshold_opt_in", _INTEGER, _CATEGORICAL),
    ("census_firmware_manufacturer_identifier", _INTEGER, _MODEL_CATEGORICAL),
    ("census_firmware_version_identifier", _INTEGER, _CATEGORICAL),
    ("census_is_secure_boot_enabled", _INTEGER, _MODEL_CATEGORICAL),
    ("census_is_wim_boot_enabled", _INTEGER, _CATEGORICAL),
    ("census_is_virtual_device", _INTEGER, _CATEGORICAL),
    ("census_is_touch_enabled", _INTEGER, _CATEGORICAL),
    ("census_is_pen_capable", _INTEGER, _CATEGORICAL),
    ("census_is_always_on_always_connected_capable", _INTEGER, _CATEGORICAL),
    ("wdft_is_gamer", _INTEGER, _MODEL_CATEGORICAL),
    ("wdft_region_identifier", _INTEGER, _MODEL_CATEGORICAL),
    ("has_detections", _INTEGER, _LABEL),
)


def _get_columns_by_role(*roles: str) -> tuple[str, ...]:
    return tuple(name for name, _, role in _COLUMN_SPECS if role in roles)


KEY = "machine_identifier"
LABEL = "has_detections"
NUMERIC_COLUMNS = _get_columns_by_role(_NUMERIC)
CATEGORICAL_COLUMNS = _get_columns_by_role(_CATEGORICAL, _MODEL_CATEGORICAL)
MODEL_CATEGORICAL_COLUMNS = _get_columns_by_role(_MODEL_CATEGORICAL)
FEATURE_COLUMNS = _get_columns_by_role(_CATEGORICAL, _MODEL_CATEGORICAL, _NUMERIC)

# ROLES covers all features for screening; MODEL_ROLES is the fixed subset used to train detectors.
ROLES = Roles(CATEGORICAL_COLUMNS, NUMERIC_COLUMNS, LABEL)
MODEL_ROLES = Roles(MODEL_CATEGORICAL_COLUMNS, NUMERIC_COLUMNS, LABEL)

SCHEMA = StructType([StructField(name, dtype) for name, dtype, _ in _COLUMN_SPECS])

# Subsequent reports are unlabelled and carry an event time (device clock) and an arrival time.
REPORT_TIMESTAMP_COLUMNS = ("reported_at", "received_at")
REPORT_SCHEMA = StructType(
    [SCHEMA[name] for name in FEATURE_COLUMNS]
    + [StructField(name, TimestampNTZType()) for name in REPORT_TIMESTAMP_COLUMNS]
)

REPAIRS = RepairRules(
    # Null means that no security product is running.
    fills={"is_protected": 0},
    # Map each canonical value to the spelling variants that machines report.
    synonyms={
        "smart_screen": {
            "Off": ["off", "of", "OFF", "00000000", "0", "&#x03;"],
            "On": ["ON", "on", "Enabled"],
            "Block": ["BLOCK", "Deny"],
            "RequireAdmin": ["requireadmin", "requireAdmin", "RequiredAdmin"],
            "Prompt": ["Promt", "Promprt", "prompt"],
            "Warn": [""],
        }
    },
)

# Settings to group by when reporting detection rates, individually and in pairs.
MONITORED_SETTINGS = (
    "census_is_secure_boot_enabled",
    "census_activation_channel",
    "av_products_installed",
    "census_os_wu_auto_update_options_name",
)
MONITORED_PAIRS = (
    ("census_activation_channel", "census_is_secure_boot_enabled"),
    ("engine_version", "smart_screen"),
    ("av_products_installed", "census_is_secure_boot_enabled"),
)
