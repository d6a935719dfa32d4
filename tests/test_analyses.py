"""Boundary tests for the audits and analyses, using hand-computed expected results."""

import math
import random
from collections import Counter
from datetime import date, datetime

from roadledger import clean_reports
from roadledger.operators import audits, durations, repairs, revisions, trends
from roadledger.operators.feed import new_reports
from roadledger.operators.spelling import find_city_spelling_variants
from roadledger.plans import changes
from tests.builders import clean, feed, make_message, raw, report, rows, sorted_rows


def are_one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    shorter, longer = sorted((a, b), key=len)
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def test_spelling_variants_match_brute_force_comparison(spark):
    rng, prefix = random.Random(2), "X" * 2000
    names = [
        "".join(rng.choices("AÉ\U0001f697", k=rng.randint(1, 4))) for _ in range(80)
    ]
    counts = Counter(
        {name: rng.choice([1, 1, 2, 10, 19, 20]) for name in names}
        | {prefix + "A": 10, prefix + "B": 1}
    )
    expected = []
    for name, count in counts.items():
        if matches := [
            (-n, other)
            for other, n in counts.items()
            if n >= 10 * count and are_one_edit_apart(name, other)
        ]:
            expected.append((name, min(matches)[1]))
    reports = clean(
        spark,
        [
            *(report(city=name) for name in counts.elements()),
            report(state="BB", city=prefix + "C"),
        ],
    )
    assert sorted_rows(
        find_city_spelling_variants(reports), "city", "suggested_city"
    ) == sorted(expected)


def test_reporting_gap_requires_seven_days_without_reports(spark):
    reports = clean(
        spark, [report(start_time=f"2021-01-{day} 23:59") for day in (1, 8, 16)]
    )
    assert rows(trends.find_reporting_gaps(reports)) == [
        ("AA", date(2021, 1, 9), date(2021, 1, 15), 7)
    ]


def test_spike_must_exceed_three_times_baseline(spark):
    counts = {
        ("AA", "2021-01-01"): 56,
        ("AA", "2021-01-29"): 6,
        ("BB", "2021-01-01"): 56,
        ("BB", "2021-01-29"): 7,
    }
    reports = clean(
        spark,
        [
            report(state=state, start_time=day)
            for state, day in Counter(counts).elements()
        ],
    )
    assert rows(trends.detect_daily_spikes(reports)) == [
        ("BB", date(2021, 1, 29), 7, 2.0, None)
    ]


def test_adjacent_accident_intervals_do_not_overlap(spark, task_size):
    spans = [
        ("01 08:00", "03 08:00"),
        ("01 09:00", "02 09:00:00.5"),
        ("02 09:00:00.5", "02 10:00"),
    ] * 10
    reports = clean(
        spark,
        [
            report(start_time=f"2021-01-{start}", end_time=f"2021-01-{end}")
            for start, end in spans
        ],
    )
    assert rows(durations.compute_peak_open_accidents(reports)) == [
        ("AA", "ATON", 30, 20, datetime(2021, 1, 1, 9))
    ]


def test_distinguishes_exact_duplicates_from_conflicting_versions(spark):
    duplicate = report(id="copied", temperature_f=float("nan"))
    conflicting = [report(id="edited"), report(id="edited", severity=3, county="")]
    assert sorted_rows(
        audits.duplicate_ids(raw(spark, [duplicate, duplicate, *conflicting, report()]))
    ) == [
        ("copied", 2, 1, ""),
        ("edited", 2, 2, "severity,county"),
    ]


def test_repairs_use_nearby_reports_unless_location_conflicts(spark):
    coordinates = {"start_lat": 40.001, "start_lng": -90.001}
    records = [
        report(**coordinates),
        report(id="a no city", city=None, **coordinates),
        report(id="b other state", state="BB", city=None, **coordinates),
        report(id="c nowhere", city=None),
        report(id="d month first", start_time="03/04/2021 08:30"),
    ]
    repaired_df = repairs.suggest_repairs(raw(spark, records)).orderBy("id")
    assert rows(repaired_df, "city", "is_repaired") == [
        ("ATON", True),
        (None, False),
        (None, False),
        ("ATON", True),
    ]
    assert set(rows(repaired_df, "start_time")) == {(datetime(2021, 3, 4, 8, 30),)}


def test_late_reports_and_withdrawals_revise_monthly_counts(spark):
    messages = feed(
        spark,
        [
            make_message(1, "2023-07-10"),
            make_message(2, "2023-08-01", id="R-2", start_time="2023-07-30"),
            make_message(
                3,
                "2023-09-01",
                "correct",
                id="R-2",
                start_time="2023-07-30",
                severity=4,
            ),
            make_message(4, "2023-10-01", "withdraw"),
        ],
    )
    counts = revisions.compute_count_revisions(raw(spark, []), messages)
    assert [(as_of.month, total) for _, as_of, _, total in sorted_rows(counts)] == [
        (7, 1),
        (8, 2),
        (10, 1),
    ]
    assert sorted_rows(
        revisions.compute_severity_revisions(raw(spark, []), messages)
    ) == [
        ("feed", "MODERATE", "SEVERE", 1, 0.5),
        ("feed", "MODERATE", "WITHDRAWN", 1, 0.5),
    ]
    assert rows(revisions.compute_reporting_delays(new_reports(messages))) == [
        ("AA", 2, 0, 1, 0, 2880, 2880)
    ]


def test_corrections_and_withdrawals_revise_snapshot_reports(spark):
    ids = ["kept", "moved", "moved", "withdrawn", "regraded"]
    snapshot = [
        *(report(id=key, start_time="2023-06-15") for key in ids),
        report(id="mended", severity=None),
    ]
    messages = [
        make_message(1, "2023-07-01", "correct", id="moved", start_time="2023-05-31"),
        make_message(
            2,
            "2023-07-02",
            "correct",
            id="regraded",
            start_time="2023-06-15",
            severity=3,
        ),
        make_message(3, "2023-08-01", "withdraw", id="withdrawn"),
        make_message(4, "2023-09-01", "correct", id="mended", start_time="2023-06-01"),
        make_message(5, "2023-09-02", "withdraw", id="unknown"),
    ]
    tables = raw(spark, snapshot), feed(spark, messages * 2)
    assert sorted_rows(revisions.compute_count_revisions(*tables)) == [
        (date(2023, 5, 1), date(2023, 7, 1), 1, 1),
        (date(2023, 6, 1), None, 5, 5),
        (date(2023, 6, 1), date(2023, 7, 1), -2, 3),
        (date(2023, 6, 1), date(2023, 8, 1), -1, 2),
        (date(2023, 6, 1), date(2023, 9, 1), 1, 3),
    ]
    assert sorted_rows(revisions.compute_severity_revisions(*tables)) == [
        ("snapshot", "MODERATE", "HIGH", 1, 0.25),
        ("snapshot", "MODERATE", "MODERATE", 2, 0.5),
        ("snapshot", "MODERATE", "WITHDRAWN", 1, 0.25),
        ("snapshot", "UNKNOWN", "MODERATE", 1, 1.0),
    ]


def test_latest_monthly_revisions_match_upserted_table_counts(spark, data_dir):
    latest_totals = {
        month: total
        for month, _, _, total in sorted_rows(changes.count_revisions(spark, data_dir))
    }
    merged_df = clean_reports(changes.feed_upsert(spark, data_dir)).selectExpr(
        "trunc(start_time, 'month')"
    )
    assert Counter(latest_totals) == Counter(month for (month,) in rows(merged_df))


def test_diff_releases_compares_distinct_rows(spark):
    unchanged = report(id="same", temperature_f=math.nan)
    old = [
        unchanged,
        unchanged,
        report(id="gone"),
        report(id="edited", county=""),
        report(id="edited", city="B"),
    ]
    old += [
        report(id="swapped", severity=1, city="A"),
        report(id="swapped", severity=2, city="B"),
    ]
    new = [unchanged, report(id="fresh"), report(id="edited", city="B")]
    new += [
        report(id="swapped", severity=2, city="A"),
        report(id="swapped", severity=1, city="B"),
    ]
    assert sorted_rows(revisions.diff_releases(raw(spark, old), raw(spark, new))) == [
        ("edited", "changed", 2, 1, "city,county"),
        ("fresh", "added", 0, 1, None),
        ("gone", "removed", 1, 0, None),
        ("swapped", "changed", 2, 2, ""),
    ]


def test_diff_releases_scales_partitions_with_input_size(spark, monkeypatch):
    monkeypatch.setattr(revisions, "ROWS_PER_TASK", 100)
    for num_rows in (300, 1500):
        old_df, new_df = (
            spark.range(num_rows).selectExpr("id", "'AA' AS state", f"'{city}' AS city")
            for city in "AB"
        )
        diff_df = revisions.diff_releases(old_df, new_df)
        assert sorted_rows(diff_df) == [
            (i, "changed", 1, 1, "city") for i in range(num_rows)
        ]
        assert (
            max(Counter(rows(diff_df.selectExpr("spark_partition_id()"))).values())
            <= 50
        )


def test_diff_releases_handles_skewed_ids(spark, task_size):
    def make_rows(report_id: str, **overrides) -> list[dict]:
        return [report(id=report_id, severity=i, **overrides) for i in range(30)]

    same = make_rows("same", temperature_f=math.nan)
    old = [
        *same,
        *same,
        *make_rows("gone"),
        *make_rows("edited"),
        *[report(id="copied")] * 40,
        *make_rows("zero", pressure_in=0.0),
    ]
    new = [
        *same,
        *make_rows("fresh"),
        *make_rows("edited", county=""),
        *make_rows("zero", pressure_in=-0.0),
    ]
    old += [report(id="single"), report(id="kept", pressure_in=0.0), report(id=None)]
    new += [
        report(id="single", state=None),
        report(id="kept", pressure_in=-0.0),
        report(id="copied", city="B"),
    ]
    assert sorted_rows(revisions.diff_releases(raw(spark, old), raw(spark, new))) == [
        ("copied", "changed", 40, 1, "city"),
        ("edited", "changed", 30, 30, "county"),
        ("fresh", "added", 0, 30, None),
        ("gone", "removed", 30, 0, None),
        ("single", "changed", 1, 1, "state"),
    ]
