"""Column names and code format for the register of territorial units."""

# A row lists the codes of its ancestors, then its own code, then nulls.
LEVELS = ("first_level", "second_level", "third_level", "fourth_level", "extra_level")
CODE_COLUMNS = (*LEVELS, "category", "object_name")
REGION, DISTRICT = LEVELS[:2]

# Java regular expression for a valid code: "QZ" followed by 14 ASCII digits.
CODE_PATTERN = r"\AQZ[0-9]{14}\z"

# The intended grain of the typed fact table is one row per unit and day.
FACT_KEY = ("unit_code", "as_of")

# Each database generates its ids independently, so this column is excluded from comparisons.
SURROGATE_KEY = "id"

LEFT, RIGHT = SIDES = ("left", "right")
