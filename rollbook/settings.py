"""District settings that vary by school year or state."""

from collections.abc import Iterable
from dataclasses import dataclass


@dataclass(frozen=True)
class Settings:
    """Load parameters. Integer years are end years: 2026 is 2025-26.

    Attributes:
        school_year: the current year. Nightly loads cover it, and every year range ends with it.
        first_year: the earliest year that an attendance or enrollment backfill rebuilds.
        first_fluency_year: the year of the earliest reading-fluency workbook to load.
        state_test_years: labels (``"24-25"``) of the state test years to load; ``None`` loads all.
        full_year_days: minimum membership days for a student to count for accountability.
        strict_attendance: fail the load if a student-day has no term, track or flags.
    """

    school_year: int = 2026
    first_year: int = 2021
    first_fluency_year: int = 2025
    state_test_years: tuple[str, ...] | None = None
    full_year_days: int = 160
    strict_attendance: bool = False

    @property
    def backfill_years(self) -> tuple[int, ...]:
        return self._years_from(self.first_year)

    @property
    def fluency_workbooks(self) -> tuple[str, ...]:
        years = self._years_from(self.first_fluency_year)
        return tuple(f"{(year - 1) % 100:02}-{year % 100:02}" for year in years)

    def _years_from(self, start_year: int) -> tuple[int, ...]:
        return tuple(range(min(start_year, self.school_year), self.school_year + 1))


DEFAULT_SETTINGS = Settings()

# A stream cannot reprocess rows it has filtered out, so it must accept future years too.
OPEN_ENDED_SETTINGS = Settings(school_year=2099)


def validate_years(years: Iterable[int]) -> list[int]:
    """Return the sorted distinct years. Raise ``ValueError`` on empty input or a non-integer."""
    years = list(years)
    if not years:
        raise ValueError("at least one school year is needed")
    for year in years:
        if isinstance(year, bool) or not isinstance(year, int):
            raise ValueError(f"a school year must be an integer, not {year!r}")
    return sorted(set(years))
