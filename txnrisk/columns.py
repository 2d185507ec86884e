"""Column names shared across the library."""

KEY_COLUMN = "txn_id"
LABEL_COLUMN = "is_fraud"
SPLIT_COLUMN = "split_name"
FEATURES_COLUMN = "features"

SPLIT_NAMES = ("train", "valid", "test")

# Table column names. Feature vectors follow the order of FEATURE_COLUMNS.
V_COLUMNS = tuple(f"v{i}" for i in range(1, 29))
RAW_COLUMNS = ("time_s", *V_COLUMNS, "amount")
FEATURE_COLUMNS = (*RAW_COLUMNS, "hour", "day")
SCALED_COLUMNS = ("time_s", "amount", "hour", "day")
PROCESSED_COLUMNS = (
    "time_scaled",
    *V_COLUMNS,
    "amount_scaled",
    "hour_scaled",
    "day_scaled",
)

# Corresponding names used in CSV headers and model explanations.
RAW_NAMES = ("Time", *(name.upper() for name in V_COLUMNS), "Amount")
INPUT_NAMES = (*RAW_NAMES, "Hour", "Day")
LABEL_NAME = "Class"

FEATURE_COUNT = len(FEATURE_COLUMNS)
