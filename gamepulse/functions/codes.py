"""Code tables that decide which output column a log row lands in.

These are fixed by the serving tables' layouts, so they are written out here
in output-column order.
"""

from __future__ import annotations

# Game-mode codes (log_coin / log_pump ``system_type``) and the column prefix
# each one has in the rake reports, in output-column order.
RAKE_MODES: list[tuple[str, int]] = [
    ("cj", 16101),
    ("zj", 16102),
    ("gj", 16103),
    ("dj", 16104),
    ("br", 22),
    ("gs", 41),
    ("lf", 30),
    ("tr", 71),
    ("fq", 21),
    ("zjh", 40),
    ("by", 80),
    ("wrnn", 72),
]

# The player-count report names code 22 "x", has no columns for 40, 80 and 72,
# and carries an always-zero "iv" column after "dj".
PLAYER_MODES: list[tuple[str, int | None]] = [
    ("cj", 16101),
    ("zj", 16102),
    ("gj", 16103),
    ("dj", 16104),
    ("iv", None),
    ("x", 22),
    ("gs", 41),
    ("lf", 30),
    ("tr", 71),
    ("fq", 21),
]

KNOWN_MODE_CODES: list[int] = [code for _, code in RAKE_MODES]
MODE_NAMES: dict[int, str] = {code: name for name, code in RAKE_MODES}

# Operating-system buckets of the page-view reports; matching is exact.
OS_BUCKETS: list[tuple[str, list[str]]] = [
    ("windows", ["Windows"]),
    ("ios", ["iPhone/iPod", "iPad"]),
    ("android", ["Android"]),
]
OS_MATCHED: list[str] = [v for _, vals in OS_BUCKETS for v in vals]

# Landing-page log types counted by the click report.
LOAD = "Load"
BUTTON_CLICKS: list[tuple[str, str]] = [
    ("btn1_count", "Btn1Click"),
    ("btn2_count", "Btn2Click"),
    ("btn3_count", "Btn3Click"),
]

# Realm stamped on the mode reports' rows.
DEFAULT_REALM = "s1"
