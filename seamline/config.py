"""Business constants of the workshop: allocation weights, thresholds and the
garment category map. They are plain values so that a planner can see, and a
test can pin, every number the scoring uses."""

from __future__ import annotations

# The five allocation categories, in the order the planning form lists them,
# with the roster speed columns whose mean gives a tailor's speed for it.
CATEGORY_SPEED_COLUMNS: dict[str, tuple[str, ...]] = {
    "Seragam Sekolah": ("speed_white_shirt", "speed_scout_shirt"),
    "Seragam Pramuka": ("speed_scout_shirt", "speed_scout_trousers"),
    "Rok Seragam": ("speed_skirt",),
    "Kemeja/Batik": ("speed_work_shirt",),
    "Custom/Gamis/Sulit": ("speed_custom",),
}
CATEGORIES: tuple[str, ...] = tuple(CATEGORY_SPEED_COLUMNS)

# Only tailors who can sew it at all are candidates for this category.
HARD_CATEGORY = "Custom/Gamis/Sulit"

# Key used for requests whose category is none of the five: every roster
# line is a candidate, with speed 0.
OTHER_CATEGORY_KEY = "<other>"

# The six roster speed columns, in roster order.
SPEED_COLUMNS: tuple[str, ...] = (
    "speed_white_shirt",
    "speed_scout_shirt",
    "speed_skirt",
    "speed_scout_trousers",
    "speed_work_shirt",
    "speed_custom",
)

# Stored garment types of the projects table.
CLOTHES_TYPES: tuple[str, ...] = (
    "seragam sekolah",
    "seragam pramuka",
    "rok",
    "kemeja/batik",
    "custom/gamis/sulit",
)

# Garment classification of an order name: lower-cased substring tests, the
# first match wins; anything else is a custom order.
GARMENT_RULES: tuple[tuple[tuple[str, ...], str], ...] = (
    (("pramuka",), "seragam pramuka"),
    (("rok",), "rok"),
    (("kaos", "kemeja", "batik"), "kemeja/batik"),
    (("seragam",), "seragam sekolah"),
)
GARMENT_DEFAULT = "custom/gamis/sulit"

# Roster specialty as written on the roster form, and its stored short form.
SPECIALTY_LONG_FORM = "hanya bisa mengerjakan rok, atasan dan celana"
SPECIALTY_SHORT_FORM = "atasan/rok/celana"
SPECIALTIES: tuple[str, ...] = ("seragam", "semua", "atasan/rok/celana")

PROJECT_STATUSES: tuple[str, ...] = ("ongoing", "done")
TAILOR_STATUSES: tuple[str, ...] = ("idle", "working")
ASSIGNMENT_STATUSES: tuple[str, ...] = ("assigned", "submitted", "paid")
PURCHASE_UNITS: tuple[str, ...] = ("meter", "roll", "pcs", "kg", "pack")
STOCK_DIRECTIONS: tuple[str, ...] = ("IN", "OUT")
STOCK_REASONS: tuple[str, ...] = ("purchase", "production", "leftover", "initial")

# Allocation scoring.
HIGH_SPEED_TARGET = 8.0          # pieces/day above which speed matters most
CAPABLE_ALLOWANCE = 0.9          # capable when speed >= target * 0.9
SPEED_WEIGHT_FAST, ATTITUDE_WEIGHT_FAST = 40, 15
SPEED_WEIGHT_QUALITY, ATTITUDE_WEIGHT_QUALITY = 15, 40
NEAT_POINTS, COMMITTED_POINTS, PUNCTUAL_POINTS = 30, 25, 20
LOCATION_WEIGHT, AGE_WEIGHT, SPECIALTY_WEIGHT = 15, 10, 20
IDEAL_AGE = 40
SMALL_ORDER_BELOW = 20           # pieces; nearer tailors preferred below this
LARGE_ORDER_ABOVE = 50           # pieces; farther tailors preferred above this
WORKING_PENALTY = 10000
NOT_CAPABLE_PENALTY = 5000
SCORE_DECIMALS = 6               # ranking compares scores at this precision
NO_CAPACITY_DAYS = 999.0         # estimated days when a team has no speed

# Stock and dashboard thresholds.
LOW_STOCK_BELOW = 10
RECENT_PROJECTS_FINANCE = 10
RECENT_PROJECTS = 5
RECENT_PURCHASES = 5
TOP_N = 10

# Imports.
IMPORT_DEADLINE_DAYS = 30
SPREADSHEET_EPOCH = "1899-12-30"

# Purchase entries are posted with their quantity; these bounds are the form's.
MIN_QUANTITY = "0.1"

# New-tailor form bounds, limits included.
TAILOR_AGE = (17, 80)
TAILOR_DISTANCE = (0, 100)
TAILOR_SPEED = (1, 50)

# Request form bounds.
MAX_PIECES = 1_000_000

CHAT_LINK_PREFIX = "https://wa.me/"
