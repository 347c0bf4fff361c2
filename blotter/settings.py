"""Column names and defaults shared across pipeline stages."""

from fractions import Fraction

SEED = 42

TARGET = "category"
CATEGORIES = ("Other", "Property", "Vehicle", "Violent")

# Input features for all classifiers. Offence codes, weapon and case status are excluded because they depend
# on the offence and would leak the target.
NUMERIC_FEATURES = ("lat", "lon", "vict_age", "hour", "month", "day_of_week")
CATEGORICAL_FEATURES = ("area_name", "vict_sex", "vict_descent", "premis_group")

TEST_FRACTION = Fraction(1, 5)
VALIDATION_FRACTION = Fraction(1, 10)
N_FOLDS = 3
