"""A made-up panel of four stations over three bins on a Monday evening (UTC),
crossing midnight in Paris, small enough to compute results by hand."""

from __future__ import annotations

B1, B2, B3 = 1764629400000000000, 1764629700000000000, 1764630000000000000
WEATHER = {B1: (4.0, 0.0, 2.0), B2: (6.0, 1.0, 4.0), B3: (3.0, 0.5, 1.0)}
# station, bin, status, bikes, capacity, mechanical, ebike, name (made up for the test)
PANEL = [
    (1, B1, "OK", 0, 10, 0, 0, "Old"),
    (1, B2, "OK", 10, 10, 6, 4, "New"),
    (1, B3, "OK", 12, 10, 8, 4, None),
    (2, B1, "OK", 5, 20, 3, 2, "Two"),
    (2, B2, "CLOSED", 0, 20, 0, 0, "Two"),
    (2, B3, "OK", 8, 20, 3, 2, "Two"),
    (3, B1, "CLOSED", 0, 15, 0, 0, "Three"),
    (3, B2, "CLOSED", 0, 15, 0, 0, "Three"),
    (3, B3, "CLOSED", 0, 15, 0, 0, "Three"),
    (4, B1, "OK", 0, 0, 0, 0, "Four"),
    (4, B2, "OK", -1, 10, -1, 0, "Four"),
    (4, B3, "OK", 4, 10, 4, 0, "Four"),
]


def panel_rows() -> list[tuple]:
    """The panel in the source's fourteen columns."""
    return [
        (b + 49_000_000_999, b, s, bikes, cap, mech, eb, status, 48.75, 2.25, name, *WEATHER[b])
        for s, b, status, bikes, cap, mech, eb, name in PANEL
    ]
