"""Mappings from extract columns to the vendors' CSV headers and database column names."""

from rollbook.sources import extracts

# Headers of the student information system (SIS) export.
STUDENTS = {
    "local_id": "Student ID",
    "ssid": "SSID",
    "ferpa_opt_out": "FERPA Opt Out",
    "preferred_first": "Student Preferred First Name",
    "preferred_last": "Student Preferred Last Name",
    "legal_first": "Student Legal First Name",
    "legal_last": "Student Legal Last Name",
    "gender": "Student Sex",
    "date_of_birth": "Student Birth Date",
    "grade": "Grade Level",
    "ethnicity": "Student Ethnicity",
    "race": "Student Race",
    "home_city": "Student Home City",
    "school_id": "School Code",
    "school_name": "School Name",
    "entry_date": "Student Entry Date",
    "exit_date": "Student Exit Date",
    "exit_code": "Student Exit Code",
    "economically_disadvantaged": "Economically Disadvantaged",
    "iep_disability": "IEP Disability",
    "tribal_affiliation": "Tribal Affiliation",
    "yic": "YIC",
    "ell": "ELL",
    "homeless": "Homeless",
    "migrant": "Migrant",
    "email": "Student Email Address",
    "contact1_last": "Contact1 Last Name",
    "contact1_first": "Contact1 First Name",
    "contact1_email": "Contact1 Email Address",
}

# Headers shared by the Acadience benchmark and progress-monitoring exports.
_COMMON_ACADIENCE_HEADINGS = {
    "ssid": "Student State ID",
    "school_year": "School Year",
    "school_name": "School Name",
    "grade": "Student Grade Level",
}
PROBES = {
    **_COMMON_ACADIENCE_HEADINGS,
    "assessment_date": "Date",
    "subject": "Subject",
    "measure": "Score Type",
    "monitor_level": "Monitor Level",
    "score": "Score",
}

# Overrides for words whose spelling in vendor headers is not simply the capitalized form.
_SPELLINGS = {
    **{word: word.upper() for word in "fsf lnf psf nwf cls wwr orf wc".split()},
    **{word: word.upper() for word in "bqd nif nnf aqd mnf ela stem".split()},
    "ca": "C&A",
    "proficiency": "ProficiencyLevel",
    "act": "ACTScore",
    "low": "RangeLow",
    "high": "RangeHigh",
}


def _words(column: str) -> list[str]:
    return [_SPELLINGS.get(word, word.capitalize()) for word in column.split("_")]


# Benchmark headers are space-separated: nwf_cls_score maps to "NWF CLS Score".
BENCHMARKS = {
    name: " ".join(_words(name)) for name in extracts.BENCHMARK_COLUMNS
} | _COMMON_ACADIENCE_HEADINGS

# Aspire Plus headers are PascalCase: math_proficiency maps to "MathProficiencyLevel".
ASPIRE_PLUS = {
    "local_id": "LocalStudentID",
    "ssid": "StatewideStudentID",
    "grade": "ActualGradeOfStudent",
    "school_number": "ReportingSchoolNumber",
    **{name: "".join(_words(name)) for name in extracts.ASPIRE_SCORE_COLUMNS},
}

# Headers of the ACT roster and crosswalk files.
ROSTER = {
    "act_id": "ACT ID",
    "test_date": "Test Date",
    "composite_score": "ACT composite score",
    "english_score": "ACT English score",
    "math_score": "ACT math score",
    "reading_score": "ACT reading score",
    "science_score": "ACT science score",
    "stem_score": "ACT STEM score",
    "school_org_number": "School Org Number",
}
CROSSWALK = {"id_act": "ID_ACT", "id_state_assign": "ID_StateAssign"}

# Headers common to all RISE files.
RISE = {"ssid": "Student ID", "grade": "Grade", "school_name": "Enrolled School"}

# Fluency workbook headers are the space-separated column names, except for the ID.
FLUENCY_SHEETS = {
    name: " ".join(_words(name))
    for name in (*extracts.SHEET_COLUMNS, *extracts.SHEET_NAME_COLUMNS)
} | {"local_id": "ID"}

# Column names in the SIS database, where they differ from the extract's.
DATABASE_COLUMNS = {
    extracts.HOMEROOMS: {
        "local_id": "StudentID",
        "ssid": "SSID",
        "school_id": "schoolc",
        "school_abbrev": "Abbrev",
        "homeroom_course": "Course",
        "teacher_last_name": "TeacherLastName",
        "teacher_first_name": "TeacherFirstName",
    },
    extracts.WIDA_SCORES: {
        "local_id": "StudentID",
        "test_year": "Year",
        "short_title": "ShortTitle",
        "title": "Title",
        "score": "Score",
    },
    extracts.MARKS: {
        "school_year": "SchoolYear",
        "excused_absence_flag": "ExcusedAbsenceFlag",
        "unexcused_absence_flag": "UnexcusedAbsenceFlag",
    },
    extracts.SPELLS: {
        "track_id": "trkuniq",
        "school_code": "schoolc",
        "school_abbrev": "SchoolAbbrev",
        "school_year": "schyear",
        "aspire_student_id": "stuuniq",
        "local_id": "StudentID",
        "ssid": "SSID",
        "row_student_year": "RowStudentYear",
        "row_student_track": "RowStudentTrack",
        "entry_date": "edate",
        "exit_date": "xdate",
        "entry_code": "entryc",
        "exit_code": "exitc",
        "student_status": "stustatc",
        "grade": "graden",
        "is_part_time": "IsPartTime",
        "residency_code": "ResidencyCode",
        "membership_multiplier": "MembershipMultiplier",
        "is_projected": "IsProjected",
        "day_count": "DayCount",
        "membership": "Membership",
    },
}
