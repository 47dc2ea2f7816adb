"""Column names, backoff levels and feature sets of the observation model.

Observations are keyed by region, district, grid cell, date and hourly slot.
Two targets are modelled: the *beta* score and the *alpha* count. Every job in
the package takes its column names from here, so the preset below is the one
place that ties the code to the observation table's layout.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

REGION = "thing_cd"
REGION_NAME = "thing_nm"
DISTRICT = "admd_cd"
CELL = "mtr_no"
DATE = "stdr_de"
SLOT = "stdr_tm"
WEEKDAY = "day_nm"
HUMIDITY = "hd_val"
TEMPERATURE = "atp_val"
SCORE = "dcr_estn_scr"
COUNT = "falpha_co"
LOAD_TS = "load_ts"

# The twelve observation columns, in table order, with their Spark types.
OBSERVATION_TYPES: dict[str, T.DataType] = {
    REGION: T.IntegerType(),
    REGION_NAME: T.StringType(),
    DISTRICT: T.IntegerType(),
    CELL: T.LongType(),
    DATE: T.StringType(),
    SLOT: T.IntegerType(),
    WEEKDAY: T.StringType(),
    HUMIDITY: T.DoubleType(),
    TEMPERATURE: T.DoubleType(),
    SCORE: T.DoubleType(),
    COUNT: T.LongType(),
    LOAD_TS: T.TimestampType(),
}
OBSERVATION_COLUMNS: list[str] = list(OBSERVATION_TYPES)
MEASURE_COLUMNS = [HUMIDITY, TEMPERATURE, SCORE, COUNT]
DOUBLE_COLUMNS = [HUMIDITY, TEMPERATURE, SCORE]

# Keys that identify a training row: region, date, slot, cell, district, weekday.
ROW_KEYS = [REGION, DATE, SLOT, CELL, DISTRICT, WEEKDAY]
# Keys that identify one slot of one cell in the store.
SLOT_KEYS = [REGION, CELL, DATE, SLOT]
# Keys a backoff lookup depends on (every level key is a subset of these).
LOOKUP_KEYS = [REGION, CELL, SLOT, WEEKDAY, DISTRICT]

# Backoff levels, finest first: each later level is a coarser key.
BACKOFF_LEVELS: dict[int, tuple[str, ...]] = {
    1: (CELL, SLOT, WEEKDAY),
    2: (CELL, SLOT),
    3: (CELL, WEEKDAY),
    4: (CELL,),
    5: (DISTRICT,),
}
LEVEL_KEY_COLUMNS = [CELL, SLOT, WEEKDAY, DISTRICT]

# Weekday abbreviations a valid row must carry, Monday first.
WEEKDAY_NAMES = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]

# Seed of the fold and split hashes.
SPLIT_SEED = 2019
N_FOLDS = 5
TEST_FRACTION = 0.2

TRAIN_SIDE = "train set"
TEST_SIDE = "test set"


@dataclass(frozen=True)
class FeatureSet:
    """One target with the history features that predict it.

    ``table_features`` is the column order in the training table,
    ``vector_features`` the order of the model's feature vector, and ``probe``
    the feature whose history mean decides whether a backoff level matched.
    """

    name: str
    label: str
    table_features: tuple[str, ...]
    vector_features: tuple[str, ...]
    probe: str
    level_column: str


BETA = FeatureSet(
    name="beta",
    label=SCORE,
    table_features=("ext_apt_scr", "ext_mtr_scr", "ext_hd_scr", "ext_tm_scr", "ext_day_scr"),
    vector_features=("ext_apt_scr", "ext_mtr_scr", "ext_hd_scr", "ext_tm_scr", "ext_day_scr"),
    probe="ext_apt_scr",
    level_column="beta_level",
)
ALPHA = FeatureSet(
    name="alpha",
    label=COUNT,
    table_features=("tm_alpha", "day_alpha", "mtr_alpha_mean", "mtr_alpha_max"),
    vector_features=("mtr_alpha_max", "mtr_alpha_mean", "tm_alpha", "day_alpha"),
    probe="tm_alpha",
    level_column="alpha_level",
)
FEATURE_SETS = {BETA.name: BETA, ALPHA.name: ALPHA}

# The ten per-cell group statistics, grouped by the key they are computed over.
# Each entry: key columns below the region, then (output, aggregate, input).
GROUP_STATS: list[tuple[tuple[str, ...], list[tuple[str, str, str]]]] = [
    ((CELL, SLOT), [("ext_tm_scr", "mean", SCORE), ("tm_alpha", "mean", COUNT)]),
    ((CELL, WEEKDAY), [("ext_day_scr", "mean", SCORE), ("day_alpha", "mean", COUNT)]),
    ((CELL, HUMIDITY), [("ext_hd_scr", "mean", SCORE)]),
    ((CELL, TEMPERATURE), [("ext_apt_scr", "mean", SCORE)]),
    ((CELL,), [("ext_mtr_scr", "mean", SCORE), ("mtr_alpha_max", "max", COUNT),
               ("mtr_alpha_mean", "mean", COUNT)]),
]
STAT_COLUMNS = ["ext_tm_scr", "tm_alpha", "ext_day_scr", "day_alpha", "ext_hd_scr",
                "ext_apt_scr", "ext_mtr_scr", "mtr_alpha_max", "mtr_alpha_mean"]
# Every enriched column a backoff level averages, beta set first.
ENRICHED_FEATURES = list(BETA.table_features) + list(ALPHA.table_features)

TRAINING_TABLE_COLUMNS = (
    ROW_KEYS + [SCORE] + list(BETA.table_features) + [COUNT] + list(ALPHA.table_features)
    + [BETA.level_column, ALPHA.level_column]
)

# Regression families in declaration order; a tie in score goes to the first.
FAMILIES = ["lm", "rf", "xgb", "lgbm"]
