"""Reference codes used by the student information system and reporting agencies."""

# Seasons in the order they occur within a calendar year.
SEASONS = ("Spring", "Summer", "Fall")

# Class size bands, smallest first.
SIZE_BANDS = ("-", "2-9", "10-19", "20-29", "30-39", "40-49", "50-99", "100+")

# Graduate degree levels, highest first, and those reported as "master's and other".
GRADUATE_LEVELS = ("DOCT", "MAST", "EDS", "CERT", "SP", "COS")
MASTERS_AND_OTHER = ("MAST", "COS", "EDS", "CERT", "SP")

# All degree levels, highest first; professional doctorates rank just below the research doctorate.
DEGREE_LEVELS = (
    "DOCT",
    "MD",
    "JD",
    "MAST",
    "EDS",
    "CERT",
    "SP",
    "COS",
    "BACH",
    "PRP",
    "PND",
)

# Gender codes for each label used in survey questions.
GENDER_CODES_BY_LABEL = {
    "men": ("M",),
    "women": ("F",),
    "other": ("X", "U"),
    "total": ("M", "F", "X", "U"),
}

# Federal race labels for international students and under-represented minorities.
NON_RESIDENT = "Non-Resident Alien"
MINORITY_RACES = (
    "Hispanic",
    "Black or African American",
    "American Indian or Alaska Native",
    "Native Hawaiian or Other Pacific Islander",
)

# Academic plan groups in order of precedence: major, certificate, course of study, special,
# minor and second major.
PLAN_GROUPS = ("maj", "crt", "cos", "sp", "min", "mj2")

# Plan level codes (full and two-letter forms), grouped by degree-seeking status.
DEGREE_SEEKING = "Degree Seeking"
SEEKING_LEVELS = {
    DEGREE_SEEKING: (
        "BA",
        "BACH",
        "CE",
        "CERT",
        "CO",
        "COS",
        "DO",
        "DOCT",
        "ED",
        "EDS",
        "JD",
        "MA",
        "MAST",
        "MD",
    ),
    "Non Degree Seeking": ("PND", "SP", "PRP"),
}

# Programs and forms of study that count as for-credit even though they carry no units.
UNITLESS_PROGRAMS = ("MDG", "MDGN")
UNITLESS_STUDY_FORMS = (
    "International Study - FT",
    "International Study - PT",
    "Domestic Study - FT",
    "Domestic Study - PT",
    "Exchange - Domestic",
    "Exchange - International",
)

# Withdrawal codes of students who attended at least part of the term.
ATTENDED_STATUSES = ("---", "Withdrew")

# Admission tests and components used in scholarship selection; "-" means no test.
SELECTION_TESTS = ("SAT I", "ACT", "-")
SELECTION_COMPONENTS = ("COMP", "READ", "ENGL", "MATH", "-")

# Retired SAT component codes mapped to their replacements.
RENAMED_COMPONENTS = {"VERB": "ERWS", "MATH": "MTSS"}

# Program review extracts in report order, plus additional extracts for doctoral degree recipients.
REVIEW_CATEGORIES = (
    "counts",
    "female",
    "international",
    "minority",
    "first generation",
    "transfer",
    "low income",
)
DOCTORAL_CATEGORIES = ("avg time to deg", "median time to deg")

# Years of the federal admissions and completions collection; 1920 means 2019-20.
REPORTING_YEARS = (1920, 2021, 2122, 2223, 2324, 2425, 2526)

# State error workbooks: sheets with no error records, the state person ID column, and the
# row key column that the state regenerates for every version.
OVERVIEW_SHEETS = (
    "summary",
    "changelog",
    "warnings",
    "errors",
    "vcsin xref",
    "comparison summary",
)
STATE_ID_HEADER = "SOCSEC1"
VOLATILE_HEADER = "FAKeyint"
