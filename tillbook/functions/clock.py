"""The reporting clock and report periods.

Reports are defined on the shop's local wall time, but the ledger stores UTC.
Every period is therefore turned into a half-open UTC range on the driver, so
the filter on ``created_at`` stays a plain range that Parquet can push down
and prune on.  Each local boundary is converted on its own, so days that
change their offset still come out right.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillbook import settings

_UTC = ZoneInfo("UTC")


def parse_local(value: str | datetime) -> datetime:
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    return datetime.fromisoformat(value.strip())


def ntz(value: datetime) -> Column:
    """A zone-less timestamp literal (the type ``created_at`` is stored in)."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast(T.TimestampNTZType())


def local_time(ts: Column | str, tz: str = settings.SHOP_TIME_ZONE) -> Column:
    """UTC zone-less timestamp -> local wall time in ``tz`` (zone-less)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), ts)


def local_date(ts: Column | str, tz: str = settings.SHOP_TIME_ZONE) -> Column:
    return F.to_date(local_time(ts, tz))


def local_month(ts: Column | str, tz: str = settings.SHOP_TIME_ZONE) -> Column:
    """Local calendar month as ``yyyy-MM``."""
    return F.date_format(local_time(ts, tz), "yyyy-MM")


def add_months(d: date, n: int) -> date:
    """First day of the month ``n`` months after the month of ``d``."""
    m = d.year * 12 + (d.month - 1) + n
    return date(m // 12, m % 12 + 1, 1)


@dataclass(frozen=True)
class UtcRange:
    """Half-open range ``[start, end)`` of UTC times; ``end`` None is unbounded."""

    start: datetime | None
    end: datetime | None

    def contains(self, ts: Column | str) -> Column:
        ts = F.col(ts) if isinstance(ts, str) else ts
        cond = F.lit(True)
        if self.start is not None:
            cond = ts >= ntz(self.start)
        if self.end is not None:
            cond = cond & (ts < ntz(self.end))
        return cond

    def union_span(self, other: "UtcRange") -> "UtcRange":
        """The smallest range covering both (for one shared scan)."""
        starts = [s for s in (self.start, other.start)]
        ends = [e for e in (self.end, other.end)]
        start = None if None in starts else min(starts)
        end = None if None in ends else max(ends)
        return UtcRange(start, end)


@dataclass(frozen=True)
class Clock:
    """One reading of the clock: a local wall time in the shop's zone."""

    as_of: datetime
    tz: str = settings.SHOP_TIME_ZONE

    @classmethod
    def of(cls, as_of: str | datetime = settings.REPORT_AS_OF,
           tz: str = settings.SHOP_TIME_ZONE) -> "Clock":
        return cls(parse_local(as_of), tz)

    @property
    def today(self) -> date:
        return self.as_of.date()

    def to_utc(self, local: datetime) -> datetime:
        aware = local.replace(tzinfo=ZoneInfo(self.tz))
        return aware.astimezone(_UTC).replace(tzinfo=None)

    def local_range(self, start: datetime | None, end: datetime | None) -> UtcRange:
        return UtcRange(None if start is None else self.to_utc(start),
                        None if end is None else self.to_utc(end))

    def day(self, d: date) -> UtcRange:
        start = datetime.combine(d, time())
        return self.local_range(start, start + timedelta(days=1))

    def month(self, first: date) -> UtcRange:
        first = first.replace(day=1)
        return self.local_range(datetime.combine(first, time()),
                                datetime.combine(add_months(first, 1), time()))

    def year(self, y: int) -> UtcRange:
        return self.local_range(datetime(y, 1, 1), datetime(y + 1, 1, 1))

    def week_start(self) -> date:
        return self.today - timedelta(days=6)

    def period(self, mode: str) -> UtcRange:
        """Report period of ``mode``.

        ``daily`` is the local day of the clock, ``weekly`` starts at local
        midnight six days earlier and has no upper bound, ``monthly`` and
        ``yearly`` are the whole calendar month and year.  Unknown modes are
        treated as ``monthly``.
        """
        if mode == "daily":
            return self.day(self.today)
        if mode == "weekly":
            return self.local_range(datetime.combine(self.week_start(), time()), None)
        if mode == "yearly":
            return self.year(self.today.year)
        return self.month(self.today)

    def until_now(self) -> UtcRange:
        """Everything created at or before the clock (inclusive)."""
        return UtcRange(None, self.to_utc(self.as_of) + timedelta(microseconds=1))


PARTITION_DATE = "local_date"


def in_range(df, rng: UtcRange, tz: str = settings.SHOP_TIME_ZONE, ts: str = "created_at"):
    """Rows of ``df`` whose ``ts`` lies in ``rng``.

    The filter is a plain range on ``ts`` (pushed to the Parquet scan).  When
    the table is stored partitioned by local date (a ``local_date`` column),
    the local dates the range can touch are added as a partition filter, so
    whole date folders are skipped."""
    return in_dates(df.where(rng.contains(ts)), rng, tz)


def in_dates(df, rng: UtcRange, tz: str = settings.SHOP_TIME_ZONE):
    """``df`` without the date partitions that ``rng`` can't touch; all of it
    if it isn't stored by local date."""
    out = df
    if PARTITION_DATE not in df.columns:
        return out
    zone = ZoneInfo(tz)
    if rng.start is not None:
        first = rng.start.replace(tzinfo=_UTC).astimezone(zone).date()
        out = out.where(F.col(PARTITION_DATE) >= F.lit(first))
    if rng.end is not None:
        last = (rng.end - timedelta(microseconds=1)).replace(tzinfo=_UTC).astimezone(zone).date()
        out = out.where(F.col(PARTITION_DATE) <= F.lit(last))
    return out


def normalize_mode(mode: str | None, default: str = settings.DEFAULT_REPORT_MODE) -> str:
    return mode if mode in settings.REPORT_MODES else default


def normalize_limit(limit, allowed: tuple[int, ...], default: int) -> int:
    try:
        value = int(limit)
    except (TypeError, ValueError):
        return default
    return value if value in allowed and value == limit else default
