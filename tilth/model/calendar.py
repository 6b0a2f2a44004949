"""The reporting calendar: date range, cutover date of the site and support overhaul, weekends and seasons."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.functions.columns import ColumnOrName, column, map_values
from tilth.functions.dates import month_label

# Labels for the pre- and post-cutover periods.
SITE_PERIODS = ("Pre-UX Overhaul", "Post-UX Overhaul")
SUPPORT_PERIODS = ("Pre-Process Fix", "Post-Process Fix")

# The farming seasons and their months.
WINTER = "Rabi (Winter)"
SEASONS = (
    (WINTER, (11, 12, 1, 2)),
    ("Kharif-1 (Pre-Monsoon/Boro)", (3, 4, 5, 6)),
    ("Kharif-2 (Monsoon/Aman)", (7, 8, 9, 10)),
)


@dataclass(frozen=True)
class Calendar:
    """The date range from ``start`` to ``end``, inclusive. ``cutover`` is the first day of the post-overhaul period."""

    start: date = date(2025, 1, 1)
    end: date = date(2026, 4, 30)
    cutover: date = date(2025, 12, 1)
    weekend: tuple[str, ...] = ("Friday", "Saturday")
    seasons: tuple[tuple[str, tuple[int, ...]], ...] = SEASONS

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"the calendar ends on {self.end}, before it starts on {self.start}"
            )

    @property
    def day_count(self) -> int:
        """The number of days in the calendar."""
        return (self.end - self.start).days + 1

    def covers(self, date_col: ColumnOrName = "date") -> Column:
        """Check whether a date is in range. Unlike a join with ``dim_date``, this is pushed down to the scan."""
        return column(date_col).between(self.start, self.end)

    def is_post(self, date_col: ColumnOrName = "date") -> Column:
        """Check whether a date is on or after the cutover."""
        return column(date_col) >= self.cutover

    def period(
        self, labels: tuple[str, str] = SITE_PERIODS, date_col: ColumnOrName = "date"
    ) -> Column:
        """Return the first label before the cutover, the second on or after it, and null for a null date."""
        is_post_cutover = self.is_post(date_col)
        return F.when(is_post_cutover, labels[1]).when(~is_post_cutover, labels[0])

    def season(self, date_col: ColumnOrName = "date") -> Column:
        """Return the farming season for a date."""
        return map_values(
            F.month(date_col),
            {month: name for name, months in self.seasons for month in months},
        )

    def days(self) -> Column:
        """Return an array of all dates in the calendar."""
        return F.sequence(F.lit(self.start), F.lit(self.end))

    def months(self) -> Column:
        """Return an array of the start dates of all months in the calendar."""
        return F.sequence(
            F.lit(self.start.replace(day=1)),
            F.lit(self.end),
            F.expr("INTERVAL 1 MONTH"),
        )

    def dimension(self, spark: SparkSession) -> DataFrame:
        """Build the ``dim_date`` table. ``week`` is the ISO week, so the last days of a year can be in week 1."""
        offsets_df = spark.range(self.day_count, numPartitions=1)
        day_name = F.date_format("date", "EEEE")
        return offsets_df.select(
            F.date_add(F.lit(self.start), F.col("id").cast("int")).alias("date")
        ).withColumns(
            {
                "year": F.year("date").cast("long"),
                "month": F.month("date").cast("long"),
                "month_name": F.date_format("date", "MMMM"),
                "year_month": month_label("date"),
                "quarter": F.format_string("Q%d", F.quarter("date")),
                "week": F.weekofyear("date").cast("long"),
                "day_name": day_name,
                "is_weekend": day_name.isin(list(self.weekend)),
                "agri_season": self.season(),
                "period_flag": self.period(),
            }
        )


CALENDAR = Calendar()
