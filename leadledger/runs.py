"""Load window and run timestamp. Jobs never read the system clock, so runs are reproducible."""

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from leadledger.errors import InvalidRunError

HISTORY_START = date(2026, 1, 1)


@dataclass(frozen=True)
class LoadRun:
    """One load of both sources, up to and including ``target_date``.

    An incremental load covers the target date's month, since the ad platform restates recent days
    and leads keep changing status. A full load starts at ``history_start`` instead. ``run_time``
    is the wall-clock timestamp recorded on every row that the load writes.
    """

    target_date: date
    run_time: datetime
    full_load: bool = False
    history_start: date = HISTORY_START

    def __post_init__(self) -> None:
        if self.run_time.tzinfo is not None:
            raise InvalidRunError(
                "run_time is a wall-clock time and must not carry a time zone"
            )
        if self.target_date > self.run_time.date():
            raise InvalidRunError(
                f"target date {self.target_date} lies after the run time"
            )
        if self.target_date < self.history_start:
            raise InvalidRunError(
                f"target date {self.target_date} lies before {self.history_start}"
            )

    @property
    def first_day(self) -> date:
        """The first date in the load window."""
        return self.history_start if self.full_load else self.target_date.replace(day=1)

    @property
    def days(self) -> list[date]:
        """All dates in the load window."""
        return [
            self.first_day + timedelta(days=n)
            for n in range((self.end - self.start).days)
        ]

    @property
    def start(self) -> datetime:
        """The start of the load window (inclusive)."""
        return datetime.combine(self.first_day, time.min)

    @property
    def end(self) -> datetime:
        """The end of the load window (exclusive)."""
        return datetime.combine(self.target_date + timedelta(days=1), time.min)

    @property
    def name(self) -> str:
        """The run's identifier in the journal, stable across restarts."""
        return f"{self.first_day}_{self.target_date}_{self.run_time:%Y%m%dT%H%M%S}"


# Default run and as-of date for the predefined queries.
DEFAULT_RUN = LoadRun(target_date=date(2026, 7, 14), run_time=datetime(2026, 7, 15))
DEFAULT_AS_OF = DEFAULT_RUN.target_date
