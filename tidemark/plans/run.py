"""What one run works on, and the rules that it follows."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field
from datetime import date, datetime, timezone

from tidemark.functions.calendar import to_utc
from tidemark.operators.selections import Selection
from tidemark.schemas import (
    FILE_INDICATOR_KEY,
    INDICATOR_KEY,
    PER_INDICATOR_KEY,
    STAGING_KEY,
)


@dataclass(frozen=True)
class Policy:
    """Choices between keeping tables as existing readers know them (the defaults) and losing nothing.

    per_indicator     Indicators never displace each other. A body is stored if it differs from its own
                      indicator's last, files are told apart by country, and staging's key has the indicator.
                      A warehouse must keep to one setting.
    keep_superseded   A new download leaves older registry rows in place, so file history stays queryable.
    strict            A parse run that quarantines anything fails before it changes staging.
    """

    per_indicator: bool = False
    keep_superseded: bool = False
    strict: bool = False

    @property
    def file_key(self) -> tuple[str, ...]:
        return INDICATOR_KEY if self.per_indicator else FILE_INDICATOR_KEY

    @property
    def staging_key(self) -> tuple[str, ...]:
        return PER_INDICATOR_KEY if self.per_indicator else STAGING_KEY


@dataclass(frozen=True)
class Run:
    """A run is its time and its selection. Starting a job again with the same two resumes it."""

    at: datetime = field(default_factory=lambda: datetime.now(timezone.utc))
    selection: Selection = Selection()
    policy: Policy = Policy()

    @property
    def today(self) -> date:
        return to_utc(self.at).date()

    @property
    def token(self) -> str:
        selected = (
            self.selection.country or "",
            self.selection.indicator or "",
            sorted(self.selection.sources),
        )
        return hashlib.sha256(
            repr((to_utc(self.at).isoformat(), selected)).encode()
        ).hexdigest()[:8]

    @property
    def id(self) -> str:
        return f"{to_utc(self.at):%Y%m%dT%H%M%S}-{self.token}"
