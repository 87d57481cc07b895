"""A small hand-made set of feeds with dirty rows, and helpers to write it."""

from __future__ import annotations

import os

# Made-up rows for the tests: patents, inventors and owners with repeats,
# a blank title, an impossible date, orphans and a blank owner name.
PATENTS = [
    ("P1", "Rotor", "2018-03-01", "x"),
    ("P2", 'Valve, "quiet"', "2018-07-15", "x"),
    ("P3", None, "2019-01-02", "x"),
    ("P4", "Sensor", "2021-05-05", "x"),
    ("P5", "Lens", "2021-06-06", "x"),
    ("P6", "Pump", "2021-12-31", "x"),
    ("P7", "Gear", "2020-02-30", "x"),
    ("P1", "Rotor v2", "2020-01-01", "x"),
]
INVENTORS = [
    ("P1", "I1", "Ada", "Park"),
    ("P2", "I1", "A.", "Park"),
    ("P4", "I1", "Ada", "Park"),
    ("P1", "I2", "Bo", "Lindén"),
    ("P3", "I2", "Bo", "Lindén"),
    ("P1", "I2", "Bo", "Lindén"),
    ("P4", "I3", "Ada", "Park"),
    ("P7", "I3", "Ada", "Park"),
    ("P5", "I4", None, "Osei"),
    ("P9", "I5", "Eve", "Ruiz"),
]
ASSIGNEES = [
    ("P1", "C1", "Acme"),
    ("P2", "C1", "ACME INC"),
    ("P1", "C2", "Borealis"),
    ("P4", "C3", None),
    ("P4", "C1", "Acme"),
    ("P9", "C4", "Dormant"),
]


def write_feeds(spark, folder: str, patents=PATENTS, inventors=INVENTORS, assignees=ASSIGNEES, locations=None) -> str:
    """Write the feeds as Parquet under ``folder`` (line_no = 1-based position)."""
    os.makedirs(folder, exist_ok=True)

    def save(name, rows, columns):
        data = [(i + 1, *row) for i, row in enumerate(rows)]
        schema = "line_no bigint, " + ", ".join(f"{c} string" for c in columns)
        spark.createDataFrame(data, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")

    save("patent_feed", patents, ["patent_id", "patent_title", "patent_date", "unused"])
    save("inventor_feed", inventors, ["patent_id", "inventor_id", "disambig_inventor_name_first", "disambig_inventor_name_last"])
    save("assignee_feed", assignees, ["patent_id", "assignee_id", "raw_assignee_organization"])
    if locations is not None:
        save("location_feed", locations, ["location_id", "disambig_country"])
    return folder
