"""A small invented star (all rows made up for the tests) that plants every
edge case: off-list office, job, trip type and kind; ids shared by trips and
purchases; orphan trip, equipment, day and employee; a null birth date,
destination and measure. Written as ';'-separated text, as extracts arrive."""

from __future__ import annotations

import os

# Employees 1-6 (6 has no birth date), trips 1-6, equipment 1-4 and days 1-4
# (day 9 and employee 9 are missing on purpose).
PERSONNEL = """person_id;office;job;birth_date
1;PARIS;Data Engineer;1993-07-15
2;PARIS;Business Executive;1980-01-01
3;LONDON;Economist;1970-06-30
4;BERLIN;HRD;2000-02-29
5;MADRID;Data Engineer;1985-03-10
6;LONDON;Intern;
"""

MISSION = """mission_id;mission_type;destination;transport;distance_km;purpose
1;Conference;Tokyo;PLANE;9000;talk
2;Vocational Training;Lyon;TRAIN;400;course
3;Conference;Tokyo;PLANE;9000;talk
4;Team Meeting;Oslo;PLANE;1300;sync
5;Other;;CAR;50;visit
6;Vocational Training;Lyon;TRAIN;400;course
"""

MATERIEL = """equipment_id;equipment_type;model
1;PC portable;L1
2;PC portable;L2
3;Serveur;S1
4;Ecran;E1
"""

CALENDAR = """date_id;emission_date
1;2023-07-15
2;2024-07-01
3;2024-07-31
4;2024-09-01
"""

FACT = """emission_id;person_id;date_id;kind;amount_kg;recorded_at
1;2;2;mission;1000;2024-07-02 00:00:00
2;1;1;mission;250;2023-07-16 00:00:00
3;1;3;mission;500;2024-08-01 00:00:00
4;5;3;mission;4000;2024-08-01 00:00:00
5;3;4;mission;125;2024-09-02 00:00:00
6;6;2;mission;750;2024-07-02 00:00:00
9;3;2;mission;2000;2024-07-02 00:00:00
1;1;2;materiel_informatique;200;2024-07-02 00:00:00
2;1;3;materiel_informatique;300;2024-08-01 00:00:00
3;2;4;materiel_informatique;1500;2024-09-02 00:00:00
4;3;9;materiel_informatique;100;2024-07-02 00:00:00
8;3;2;materiel_informatique;600;2024-07-02 00:00:00
4;9;2;materiel_informatique;900;2024-07-02 00:00:00
3;4;4;materiel_informatique;;2024-09-02 00:00:00
7;4;2;other;50;2024-07-02 00:00:00
"""

TABLES = {
    "personnel": PERSONNEL,
    "mission": MISSION,
    "materiel": MATERIEL,
    "calendar": CALENDAR,
    "emission_fact": FACT,
}


def write_edge_star(root: str, **replace: str) -> str:
    """Write the star as '<root>/<table>.csv' files; keyword arguments replace
    whole tables."""
    os.makedirs(root, exist_ok=True)
    for name, text in {**TABLES, **replace}.items():
        with open(os.path.join(root, f"{name}.csv"), "w", encoding="utf-8") as fh:
            fh.write(text)
    return root
