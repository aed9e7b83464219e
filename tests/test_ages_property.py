"""Item ages from ISO 8601 text, checked against a plain-Python computation.

The update times are generated for the test: valid and impossible dates,
optional fractions, ``Z`` or offsets, and text that is not a date at all.
"""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from spokes.functions import age_days, iso_local_datetime

AS_OF = dt.datetime(2025, 7, 1, 0, 0, 0)
LOCAL = re.compile(r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?(?:Z|[+-]\d{2}:\d{2})?$")


def expected_age(text: str) -> int | None:
    m = LOCAL.match(text)
    if not m:
        return None
    year, month, day, hour, minute, second, fraction = m.groups()
    try:
        local = dt.datetime(int(year), int(month), int(day), int(hour), int(minute), int(second),
                            int((fraction or "0").ljust(6, "0")))
    except ValueError:
        return None
    elapsed = AS_OF - local
    micros = (elapsed.days * 86_400 + elapsed.seconds) * 1_000_000 + elapsed.microseconds
    return micros // (86_400 * 1_000_000)


@st.composite
def update_time(draw):
    if draw(st.integers(0, 9)) == 0:
        return draw(st.sampled_from(["", "last tuesday", "2024-13-01T00:00:00Z", "2024/03/03 10:00:00",
                                     "2024-03-03T25:00:00Z", "2023-02-29T12:00:00Z"]))
    moment = draw(st.datetimes(dt.datetime(2018, 1, 1), dt.datetime(2028, 1, 1)))
    text = moment.strftime("%Y-%m-%dT%H:%M:%S")
    digits = draw(st.sampled_from([0, 0, 3, 6]))
    if digits:
        text += "." + f"{moment.microsecond:06d}"[:digits]
    text += draw(st.sampled_from(["", "Z", "Z", "-06:00", "+02:00", "+05:30"]))
    return text


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(update_time(), min_size=20, max_size=200))
def test_age_days_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "updated_at string")
    got = [r.age for r in df.select(age_days(iso_local_datetime("updated_at"), AS_OF).alias("age")).collect()]
    assert got == [expected_age(t) for t in texts]
