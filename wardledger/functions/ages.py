"""Age calculation and the three age banding schemes used in reports."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, dayofmonth, lit, month, when, year

from wardledger.functions import ColumnOrName, as_column


def age_years(birthdate: ColumnOrName, as_of: date) -> Column:
    """Return the age in completed years as of a date: 0 for a future birthdate, null for a missing one.

    Someone born on 29 February turns a year older on 1 March in non-leap years.
    """
    dob = as_column(birthdate)
    is_before_birthday = (
        month(dob) * 100 + dayofmonth(dob) > as_of.month * 100 + as_of.day
    )
    return when(dob > lit(as_of), 0).otherwise(
        as_of.year - year(dob) - is_before_birthday.cast("int")
    )


@dataclass(frozen=True)
class AgeBands:
    """Labeled age ranges.

    Attributes:
        bands: ``(label, min_age, max_age)`` with inclusive bounds; ``None`` means no upper bound.
        otherwise: The fallback label for a null age or an age outside every band.
    """

    bands: tuple[tuple[str, int, int | None], ...]
    otherwise: str

    @property
    def labels(self) -> list[str]:
        """All labels, youngest band first and the fallback last."""
        return [label for label, _, _ in self.bands] + [self.otherwise]

    def label(self, age: ColumnOrName) -> Column:
        """Return the label of the first band that contains ``age``."""
        age = as_column(age)
        matches = [
            when(
                age >= min_age if max_age is None else age.between(min_age, max_age),
                label,
            )
            for label, min_age, max_age in self.bands
        ]
        return coalesce(*matches, lit(self.otherwise))


# Age bands for the management report. Its life stages omit age 5, which is shown as "Unknown".
FIVE_YEAR_BANDS = AgeBands(
    (
        ("Under 5", 0, 4),
        ("5-9", 5, 9),
        ("10-14", 10, 14),
        ("15-19", 15, 19),
        ("20-24", 20, 24),
    ),
    "Other",
)
LIFE_STAGE_BANDS = AgeBands(
    (
        ("Under 5", 0, 4),
        ("6-17", 6, 17),
        ("18-35", 18, 35),
        ("36-50", 36, 50),
        ("Above 50", 51, None),
    ),
    "Unknown",
)
CHILD_ADULT_BANDS = AgeBands((("under_five", 0, 4), ("under_thirteen", 5, 12)), "adult")
