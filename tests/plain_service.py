"""Reference implementation of the service without models. Recomputes all state on every check."""

from collections import defaultdict
from datetime import datetime
from itertools import pairwise
from statistics import fmean, median

from loadloom.functions.times import DAY, HOUR, MINUTE, QUARTER_HOUR

Record = tuple[datetime, float | None]


def filter_usable_records(records: list[Record]) -> list[Record]:
    """Return the records in segments of at least 72 rows with no gap over 90 minutes."""
    segments: list[list[Record]] = []
    for record in sorted(records, key=lambda record: record[0]):
        if not segments or record[0] - segments[-1][-1][0] > 90 * MINUTE:
            segments.append([])
        segments[-1].append(record)
    return [record for segment in segments if len(segment) >= 72 for record in segment]


def reference_fallbacks(records: list[Record]) -> list[tuple]:
    """Return (peak hour, index, start, end, threshold, excess load) for each interval with data."""
    loads = [
        (time, load)
        for time, load in filter_usable_records(records)
        if load is not None
    ]
    loads_by_hour = defaultdict(list)
    for time, load in loads:
        loads_by_hour[time.hour].append(load)
    means = defaultdict(
        lambda: float("nan"), {h: round(fmean(v), 6) for h, v in loads_by_hour.items()}
    )
    local_minima = [
        h for h in range(1, 23) if means[h] < means[h - 1] and means[h] < means[h + 1]
    ]
    fallbacks = []
    for index, (start, end) in enumerate(pairwise([0, *local_minima, 23])):
        if candidates := [
            (-load, time) for time, load in loads if start <= time.hour < end
        ]:
            threshold = median(load for _, load in loads)
            excess_load = max(
                -fmean(negated_load for negated_load, _ in candidates) - threshold, 0
            )
            fallbacks.append(
                (min(candidates)[1].hour, index, start, end, threshold, excess_load)
            )
    return fallbacks


def reference_alerts(rows: list[tuple]) -> list[tuple]:
    """Return the meter, check time, peak time and remaining fallback fields of each due alert."""
    records_by_meter = defaultdict(list)
    for meter, time, load in rows:
        records_by_meter[meter].append((time, load))
    times = [
        time
        for records in records_by_meter.values()
        for time, _ in filter_usable_records(records)
    ]
    check_time, alerts = min(times).replace(minute=0, second=0, microsecond=0), []
    while check_time < max(times) + HOUR:
        for meter, records in records_by_meter.items():
            available_records = [
                record for record in records if record[0] + HOUR <= check_time
            ]
            if any(check_time < time + HOUR + DAY for time, _ in available_records):
                for hour, *fallback_fields in reference_fallbacks(available_records):
                    peak_time = check_time.replace(hour=hour, minute=0)
                    if 30 * MINUTE <= peak_time - check_time <= 45 * MINUTE:
                        alerts.append((meter, check_time, peak_time, *fallback_fields))
        check_time += QUARTER_HOUR
    return sorted(alerts)
