"""Configuration of a run's scope and the business rules that affect its results."""

from dataclasses import dataclass
from typing import Literal


@dataclass(frozen=True)
class Rules:
    """Rules for aggregating raw weather and hotel statistics into monthly results.

    Attributes:
        first_year, last_year: Inclusive range of years to process.
        country: Two-letter country code of the stations to keep.
        last_month: Last calendar month of each year for which hotel nights are aggregated.
        country_match: Whether ``, FR`` is matched as a substring or a suffix of the station name.
        name_match: Whether hotel nights are joined on department name by substring or exact match.
        lettered_codes: Alphanumeric department codes accepted in addition to integer codes.
        west_letters: Hemisphere letters that make a longitude negative.
        numeric_extremes: Compare maxima and minima as numbers instead of as raw strings.
        mask_markers: Exclude missing-value markers instead of treating them as measurements.
        fill_unknown: Fill missing names and codes with ``''`` and missing nights with 0 instead of leaving them null.
    """

    first_year: int = 2010
    last_year: int = 2019
    country: str = "FR"
    last_month: int = 11
    country_match: Literal["contains", "suffix"] = "contains"
    name_match: Literal["contains", "exact"] = "contains"
    lettered_codes: tuple[str, ...] = ()
    west_letters: tuple[str, ...] = ("O",)
    numeric_extremes: bool = False
    mask_markers: bool = False
    fill_unknown: bool = True

    def __post_init__(self) -> None:
        if self.first_year > self.last_year:
            raise ValueError(
                f"first_year {self.first_year} lies after last_year {self.last_year}"
            )
        if not 1 <= self.last_month <= 12:
            raise ValueError(f"last_month must be 1 to 12, not {self.last_month}")
        if self.mask_markers and not self.numeric_extremes:
            raise ValueError(
                "Markers can only be masked if extremes are compared as numbers"
            )

    @property
    def years(self) -> range:
        return range(self.first_year, self.last_year + 1)

    @property
    def months(self) -> list[str]:
        """The months for which hotel nights are aggregated, as ``yyyy-MM`` in chronological order."""
        return [
            f"{year}-{month:02d}"
            for year in self.years
            for month in range(1, self.last_month + 1)
        ]

    @property
    def country_suffix(self) -> str:
        """The country suffix used in station names, such as ``, FR``."""
        return f", {self.country}"


# Reproduces the originally published results, including their known bugs.
ORIGINAL = Rules()

# Fixes all known bugs in the original rules.
CORRECTED = Rules(
    last_month=12,
    country_match="suffix",
    name_match="exact",
    lettered_codes=("2A", "2B"),
    west_letters=("O", "W"),
    numeric_extremes=True,
    mask_markers=True,
    fill_unknown=False,
)
