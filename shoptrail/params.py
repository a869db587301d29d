"""Batch report parameters: a time range and a target page flow."""

import json
import re
from dataclasses import dataclass
from datetime import datetime, timedelta

from shoptrail.functions.ids import ID_TOKEN_PATTERN
from shoptrail.functions.text import VISIBLE_CHARACTER_PATTERN
from shoptrail.functions.times import DATE_PATTERN, TIMESTAMP_PATTERN


class InvalidParams(ValueError):
    """Raised when a report's JSON parameters are invalid."""


@dataclass(frozen=True)
class ReportParams:
    """Parameters for a report over ``[start_at, end_before)``; ``None`` means unbounded."""

    start_at: datetime | None = None
    end_before: datetime | None = None
    flow: tuple[int, ...] = ()

    @property
    def flow_pairs(self) -> list[tuple[int, int]]:
        """The distinct pairs of adjacent pages in the flow, in order."""
        return list(dict.fromkeys(zip(self.flow, self.flow[1:])))

    @classmethod
    def from_json(cls, text: str) -> "ReportParams":
        """Parse a JSON object with optional keys ``startDate``, ``endDate`` and ``targetPageFlow``.

        Each bound is a date or a timestamp; blank means unbounded. The end bound is exclusive
        when given as a date and inclusive when given as a timestamp.
        """
        try:
            fields = json.loads(text, parse_constant=_reject_json_constant)
        except (TypeError, ValueError) as error:
            raise InvalidParams(
                f"the parameters are not valid JSON: {error}"
            ) from error
        if not isinstance(fields, dict):
            raise InvalidParams("the parameters are not a JSON object")
        flow = fields.get("targetPageFlow")
        return cls(
            start_at=_parse_time_bound(fields, "startDate"),
            end_before=_parse_time_bound(
                fields, "endDate", past_full_time=timedelta(seconds=1)
            ),
            flow=(
                tuple(map(int, re.findall(ID_TOKEN_PATTERN, flow)))
                if isinstance(flow, str)
                else ()
            ),
        )


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not a JSON value")


def _parse_time_bound(
    fields: dict, key: str, past_full_time: timedelta = timedelta()
) -> datetime | None:
    value = fields.get(key)
    if value is None or not re.search(VISIBLE_CHARACTER_PATTERN, str(value)):
        return None
    try:
        if re.fullmatch(DATE_PATTERN, str(value)):
            return datetime.strptime(value, "%Y-%m-%d")
        if re.fullmatch(TIMESTAMP_PATTERN, str(value)):
            return datetime.strptime(value, "%Y-%m-%d %H:%M:%S") + past_full_time
    except OverflowError:
        # Treat an end bound at the last representable second as unbounded.
        return None
    except ValueError as error:
        raise InvalidParams(f"{key} {value!r} does not exist") from error
    raise InvalidParams(
        f"{key} {value!r} is neither yyyy-MM-dd nor yyyy-MM-dd HH:mm:ss"
    )


# Page IDs from the home page to the receipt page.
PURCHASE_FLOW = (1, 2, 3, 4, 5, 6, 7)

# Abuse threshold: the number of clicks by one user on one ad.
CLICK_LIMIT = 100

# Default parameters for the named queries, used unless overridden by configuration.
STANDARD_PARAMS_JSON = '{"startDate": "2024-03-05", "endDate": "2024-03-31", "targetPageFlow": "1,2,3,4,5,6,7"}'
