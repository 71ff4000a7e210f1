"""Fixed vocabularies of the inventory.

These lists act as filters: a value outside them is excluded wherever a report
restricts to "listed" values. They are compared exactly, case and spaces
included.
"""

# Offices reported on the dashboard.
OFFICES = ("LOSANGELES", "PARIS", "LONDON", "NEWYORK", "SHANGHAI", "BERLIN")

# Job titles that can be selected in the questions.
JOBS = ("Business Executive", "Data Engineer", "Economist", "HRD")

# Trip categories that can be selected in the questions.
MISSION_TYPES = (
    "Vocational Training",
    "Conference",
    "Business Meeting",
    "Development",
    "Team Meeting",
)

# Stored kinds of emission fact.
MISSION = "mission"
EQUIPMENT = "materiel_informatique"
KINDS = (MISSION, EQUIPMENT)

# Office parameter meaning "every listed office".
ALL_OFFICES = "ALL_OFFICES"
