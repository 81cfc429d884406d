"""Small versions of all standard tables, covering the edge cases that their data contracts allow.

All data is synthetic, including the malformed files. Keys are skewed: site 1 and device 1 account for about
half of all rows. Times, dates and values are drawn from small pools, so that ties are common.
"""

import json
import math
from datetime import date
from tests.tables import at, split

FIRST_DAY = date(2025, 5, 25)
SKEWED_KEYS = (1, 1, 1, 1, 1, 2, 3, 4, 5, 6)
BAD_DATES = (
    None,
    "",
    "2024-02-30",
    "2024-1-05",
    "2024-01-05 ",
    "2024-01-05\n",
    "05/01/2024",
    "2024-01-05T00:00",
    "2024",
)
BAD_BODIES = (
    None,
    "",
    " ",
    "null",
    "[1]",
    '"text"',
    "<html>",
    '{"a": ',
    "{'a': 1}",
    '{"a": 1} x',
    "{} {}",
    "{}",
)
CSV_COLUMNS = (
    "date",
    "ETo",
    "VPD",
    "soil_moisture",
    "soil_temp",
    "categorie",
    "pump_status",
    "irrigation_volume",
)
