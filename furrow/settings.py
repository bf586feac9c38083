"""Default band lists, thresholds and sizes for the jobs."""

from datetime import date

# Surface imagery: blue, green, red and near infrared are kept as layers; short-wave infrared is only used for NDWI.
BANDS = ("b2", "b3", "b4", "b8")
STORED_BANDS = (*BANDS, "b11")
INDICES = ("ndvi", "ndwi", "evi")
LAYERS = (*BANDS, *INDICES)
REFLECTANCE_SCALE = 10000
MAX_CLOUD_PCT = 20

# Uncorrected imagery and its date range for exploratory analysis (end exclusive).
RAW_BANDS = (
    "b1",
    "b2",
    "b3",
    "b4",
    "b5",
    "b6",
    "b7",
    "b8",
    "b8a",
    "b9",
    "b10",
    "b11",
    "b12",
)
RAW_INDICES = ("ndvi", "evi")
RAW_LAYERS = (*RAW_BANDS, *RAW_INDICES)
RAW_START = date(2022, 1, 1)
RAW_END = date(2022, 12, 31)

# Cropland class codes in the two land-cover products.
YEARLY_CROP_CLASS = 12
SCENE_CROP_CLASS = 4

# Compositing and patches.
INTERVAL_DAYS = 15
GAP_DAYS = 1
PATCH_RADIUS = 16

# Stored rasters that are updated in place are partitioned into square zones of this size.
ZONE_DEGREES = 1

# Training data.
MODEL_FEATURES = ("ndwi", "ndvi", "b2", "evi")
TRAIN_SHARE = 0.8
PATCH_TRAIN_SHARE = 0.9
BALANCE_THRESHOLD = 0.1
COVER_SAMPLE_SIZE = 1000
COVER_SAMPLE_METRES = 500
POINTS_PER_CLASS = 200
