"""Small edge-case tables for tests. All data, including the malformed values, is synthetic.

Timestamps fall on coarse intervals, plus or minus a microsecond, so that many rows tie or land exactly
on a window boundary. The data is skewed (one symbol has half the rows), and nullable columns are often null.
"""

import json
import random
from pathlib import Path

from tests.support import write_table

SYMBOLS = ["KAVOQSD"] * 6 + [
    "ZERINQSD",
    "ZERINQSD",
    "LUDEXQSD",
    "kavoqsd",
    "UNKNOWN",
    'Ö"\\',
]
LISTED = ["KAVOQSD", "ZERINQSD", "LUDEXQSD", "UNKNOWN", "IDLEQSD"]
MODELS = ["price_direction", "shadow"]
MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    "{]",
    "upstream reset",
    '{"data": {"p": "1"',
    '{"data": {}} and more',
]
INVALID_NUMBERS = ["", "NaN", "Infinity", "1,5", "n/a", True, [1]]
