"""Schemas and keys of the three dimension tables and thirteen fact tables."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace

from rollbook.assessments import (
    ACT_SECTIONS,
    ASPIRE_COMBINED_SUBJECTS,
    ASPIRE_SUBJECTS,
    RISE_STRANDS,
    WIDA_DOMAINS,
    WRITING_RUBRIC,
)

STAGING = "staging"
WAREHOUSE = "warehouse"

# Writer types. A table converted from streaming to batch can never be converted back.
BATCH_WRITER = "batch loads"
STREAM_WRITER = "a stream"
BATCH_AFTER_HANDOVER = "batch loads since its stream handed it over"


@dataclass(frozen=True, eq=False)
class Table:
    """A declarative table definition.

    Attributes:
        columns: ordered mapping of column name to SQL type.
        key: primary key columns, which are non-null and jointly unique. May be empty.
        required: additional non-null columns.
        parents: foreign keys, mapping each column to the table it references.
        defaults: per-column values used to backfill existing rows when a migration adds a column.
        retired: columns that a migration drops.
        by_year: whether the table is partitioned by its ``school_year``, if it has one.
        by_day: date column that partitions a streaming table instead, to limit how much each
            micro-batch rewrites.
        bucketed: whether to bucket the table by its key, so upserts can match existing rows
            without shuffling them. Ignored if the table has no key or is date-partitioned.
        writer: the type of job that writes to the table.
        private: internal streaming columns that are hidden from readers.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    parents: Mapping[str, "Table"] = field(default_factory=dict)
    defaults: Mapping[str, object] = field(default_factory=dict)
    retired: tuple[str, ...] = ()
    namespace: str = WAREHOUSE
    by_year: bool = True
    by_day: str | None = None
    bucketed: bool = True
    writer: str = BATCH_WRITER
    private: tuple[str, ...] = ()

    @property
    def partition(self) -> str | None:
        is_year_partitioned = self.by_year and "school_year" in self.columns
        return self.by_day or ("school_year" if is_year_partitioned else None)

    @property
    def is_bucketed(self) -> bool:
        return self.bucketed and bool(self.key) and not self.by_day

    def types(self, *names: str) -> dict[str, str]:
        """Return the SQL types of the named columns."""
        return {name: self.columns[name] for name in names}

    def extended(self, **columns: str) -> "Table":
        """Return a copy of this definition with additional columns."""
        return replace(self, columns={**self.columns, **columns})

    def streamed(self, by_day: str | None = None, **private: str) -> "Table":
        """Return the streaming variant of this definition, with optional private columns."""
        extended_table = self.extended(**private)
        return replace(
            extended_table, by_day=by_day, writer=STREAM_WRITER, private=tuple(private)
        )


def columns_of_type(sql_type: str, names: Iterable[str] | str) -> dict[str, str]:
    """Map each column name to ``sql_type``; ``names`` may be a space-separated string."""
    return dict.fromkeys(names.split() if isinstance(names, str) else names, sql_type)


def _ranking_columns(prefix: str = "") -> dict[str, str]:
    return {f"{prefix}class_rank": "int", f"{prefix}quartile": "smallint"}


SCHOOLS = Table(
    "dim_schools",
    {"school_id": "int", "school_name": "string"},
    key=("school_id",),
    bucketed=False,
)

STUDENTS = Table(
    "dim_students",
    {
        **columns_of_type("bigint", "local_id ssid"),
        **columns_of_type(
            "string",
            "ferpa_opt_out preferred_first preferred_last legal_first legal_last",
        ),
        **columns_of_type("string", "display_first display_last gender"),
        "date_of_birth": "date",
        "grade": "int",
        **columns_of_type("string", "ethnicity race home_city"),
        "school_id": "int",
        **columns_of_type("date", "entry_date exit_date"),
        "exit_code": "string",
        "is_active": "boolean",
        **columns_of_type(
            "string",
            "economically_disadvantaged iep_disability tribal_affiliation yic ell",
        ),
        "homeless": "double",
        **columns_of_type(
            "string", "migrant email contact1_last contact1_first contact1_email"
        ),
    },
    key=("local_id",),
    parents={"school_id": SCHOOLS},
)

HOMEROOM = Table(
    "dim_homeroom",
    {
        "local_id": "bigint",
        "school_year": "int",
        "ssid": "bigint",
        "school_id": "int",
        **columns_of_type("string", "school_abbrev homeroom_course homeroom_teacher"),
    },
    key=("local_id", "school_year"),
    # Homerooms were stored without a year until 2025-26.
    defaults={"school_year": 2026},
)

ATTENDANCE_COUNTS = (
    "periods",
    "absences",
    "excused_absences",
    "unexcused_absences",
    "tardies",
)

# Here school_id is a track id (a school's calendar for one year) and does not join to dim_schools.
ATTENDANCE = Table(
    "fact_attendance_daily",
    {
        "local_id": "bigint",
        "date": "date",
        "school_year": "int",
        "school_id": "bigint",
        "term": "smallint",
        **columns_of_type("int", ATTENDANCE_COUNTS),
    },
    key=("local_id", "date"),
    required=("school_year", *ATTENDANCE_COUNTS),
    # Loads overwrite whole year partitions, so there is no merge to benefit from bucketing.
    bucketed=False,
)

# Students can withdraw and re-enroll, so enrollment spells have no primary key.
ENROLLMENT = Table(
    "fact_enrollment",
    {
        "local_id": "bigint",
        "school_year": "int",
        **columns_of_type("bigint", "track_id ssid aspire_student_id"),
        **columns_of_type("string", "school_code school_abbrev"),
        "grade": "smallint",
        **columns_of_type("date", "entry_date exit_date"),
        **columns_of_type("string", "entry_code exit_code student_status"),
        "is_part_time": "boolean",
        "residency_code": "smallint",
        "membership_multiplier": "double",
        "is_projected": "boolean",
        "day_count": "int",
        "membership": "decimal(18,6)",
        "enrolled_160_days": "boolean",
        **columns_of_type("smallint", "row_student_year row_student_track"),
    },
)

WIDA = Table(
    "fact_wida",
    {
        "local_id": "bigint",
        "school_year": "string",
        **columns_of_type("double", WIDA_DOMAINS),
    },
    key=("local_id", "school_year"),
    retired=("overall_class_rank", "overall_quartile"),
)

_BENCHMARK_KEY = ("ssid", "school_year", "benchmark_period")
_BENCHMARK_CONTEXT = {
    "ssid": "bigint",
    **columns_of_type("string", "school_year benchmark_period school_name grade"),
}
_MEASURE_FIELD_TYPES = {
    **columns_of_type("double", "score adjusted_score national_percentile"),
    **columns_of_type("string", "status pathway"),
    "date": "date",
    **columns_of_type("int", "class_rank quartile"),
}
_UNDATED_FIELDS = "score status national_percentile"
_COMPOSITE_FIELDS = "score status pathway national_percentile date class_rank quartile"


def _measure_columns(
    prefix: str, suffixes: str = f"{_UNDATED_FIELDS} date"
) -> dict[str, str]:
    return {
        f"{prefix}_{suffix}": _MEASURE_FIELD_TYPES[suffix]
        for suffix in suffixes.split()
    }


READING = Table(
    "fact_acadience_reading",
    {
        **_BENCHMARK_CONTEXT,
        **_measure_columns("fsf"),
        **_measure_columns("lnf", "score national_percentile date"),
        **_measure_columns("psf"),
        **_measure_columns("nwf_cls", _UNDATED_FIELDS),
        **_measure_columns("nwf_wwr", _UNDATED_FIELDS),
        "nwf_date": "date",
        **_measure_columns("orf_wc", _UNDATED_FIELDS),
        **_measure_columns("orf_accuracy", _UNDATED_FIELDS),
        "orf_date": "date",
        **_measure_columns("retell", _UNDATED_FIELDS),
        **_measure_columns("retell_quality", "score status"),
        **_measure_columns("maze", "adjusted_score status national_percentile date"),
        **_measure_columns("reading_composite", _COMPOSITE_FIELDS),
        "lexile_reading": "string",
    },
    key=_BENCHMARK_KEY,
)

MATH = Table(
    "fact_acadience_math",
    {
        **_BENCHMARK_CONTEXT,
        **_measure_columns("bqd"),
        **_measure_columns("nif"),
        **_measure_columns("nnf"),
        **_measure_columns("aqd"),
        **_measure_columns("mnf"),
        **_measure_columns("comp"),
        **_measure_columns("ca"),
        **_measure_columns("math_composite", _COMPOSITE_FIELDS),
    },
    key=_BENCHMARK_KEY,
)

MONITORING = Table(
    "fact_acadience_pm",
    {
        "ssid": "bigint",
        "school_year": "string",
        "assessment_date": "date",
        **columns_of_type("string", "measure school_name grade subject"),
        "monitor_level": "double",
        "score": "int",
    },
    key=("ssid", "school_year", "assessment_date", "measure"),
)

ACT = Table(
    "fact_act",
    {
        **columns_of_type("string", "act_id test_date"),
        "ssid": "bigint",
        "school_year": "string",
        "school_org_number": "int",
        **{
            name: sql_type
            for section in ACT_SECTIONS
            for name, sql_type in {
                f"{section}_score": "smallint",
                **_ranking_columns(f"{section}_"),
            }.items()
        },
    },
    key=("act_id", "test_date"),
)


def _aspire_subject_columns(subject: str) -> dict[str, str]:
    columns = {f"{subject}_scale_score": "double", **_ranking_columns(f"{subject}_")}
    if subject != "composite":
        columns[f"{subject}_proficiency"] = "double"
    if subject not in ASPIRE_COMBINED_SUBJECTS:
        columns |= {
            f"{subject}_predicted_act{bound}": "double"
            for bound in ("", "_low", "_high")
        }
    return columns


ASPIRE_PLUS = Table(
    "fact_aspire_plus",
    {
        "local_id": "bigint",
        "school_year": "string",
        "ssid": "bigint",
        "grade": "smallint",
        "school_number": "int",
        **{
            name: sql_type
            for subject in ASPIRE_SUBJECTS
            for name, sql_type in _aspire_subject_columns(subject).items()
        },
    },
    key=("local_id", "school_year"),
)


def _build_rise_table(subject: str, result_columns: Mapping[str, str]) -> Table:
    key_columns = {"ssid": "bigint", "school_year": "string", "grade": "smallint"}
    return Table(
        f"fact_rise_{subject}",
        {**key_columns, "school_name": "string", **result_columns},
        tuple(key_columns),
    )


# Fact tables for the state tests that report a scale score and strands, keyed by subject.
RISE_SCALED = {
    subject: _build_rise_table(
        subject,
        {
            "scale_score": "double",
            **_ranking_columns(),
            "performance": "smallint",
            **{f"{strand}_performance": "smallint" for strand in strands},
        },
    )
    for subject, strands in RISE_STRANDS.items()
}
RISE_ELA = RISE_SCALED["ela"]
RISE_MATH = RISE_SCALED["math"]
RISE_SCIENCE = RISE_SCALED["science"]
RISE_WRITING = _build_rise_table(
    "writing",
    {
        "writing_score": "double",
        **columns_of_type("smallint", WRITING_RUBRIC),
        **columns_of_type("double", "composition_score conventions_score"),
        "writing_prompt_type": "string",
    },
)
RISE = {**RISE_SCALED, "writing": RISE_WRITING}

TOSCRF = Table(
    "fact_toscrf",
    {
        "local_id": "bigint",
        **columns_of_type(
            "string", "school_year assessment_window school_name grade form test_date"
        ),
        "raw_score": "double",
        **columns_of_type("string", "age age_equivalent grade_equivalent"),
        **columns_of_type("double", "percentile_rank index_score"),
        "descriptive_term": "string",
        **_ranking_columns(),
    },
    key=("local_id", "school_year", "assessment_window"),
)

STAR_SCHEMA = (
    SCHOOLS,
    STUDENTS,
    HOMEROOM,
    ATTENDANCE,
    ENROLLMENT,
    WIDA,
    READING,
    MATH,
    MONITORING,
    ACT,
    ASPIRE_PLUS,
    *RISE.values(),
    TOSCRF,
)
