"""Edge cases with small rows built in the test (all values are made up)."""

import datetime as dt

import pytest

from spotwatt.operators import filters, prices, readings, reports
from spotwatt.sources.tables import SCHEMAS

UTC = dt.timezone.utc


def _docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["meter_documents"])


def _doc(doc_id, fetched, months, meter="m1", role="consumption", year=2025):
    return {"doc_id": doc_id, "meter_id": meter, "role": role, "year": year,
            "fetched_at": fetched, "months": months}


def _month(month, raw=None, netted=None):
    return {"month": month, "hourly_values": raw, "hourly_values_netted": netted}


def test_repeated_autumn_hour_keeps_the_last_and_the_summer_offset(spark):
    t0 = dt.datetime(2025, 11, 1, tzinfo=UTC)
    docs = _docs(spark, [_doc(1, t0, [_month(10, raw=[{"t": "2025-10-26T03:00:00", "v": 100.0},
                                                       {"t": "2025-10-26T03:00:00", "v": 200.0}])])])
    out = readings.latest_readings(readings.flatten_readings(docs)).collect()
    assert len(out) == 1
    assert out[0]["consumption_kwh"] == 0.2
    assert out[0]["ts"] == dt.datetime(2025, 10, 26, 0, 0)


def test_nonexistent_spring_hour_shares_the_next_instant(spark):
    t0 = dt.datetime(2025, 4, 1, tzinfo=UTC)
    docs = _docs(spark, [_doc(1, t0, [_month(3, raw=[{"t": "2025-03-30T03:00:00", "v": 100.0},
                                                      {"t": "2025-03-30T04:00:00", "v": 300.0}])])])
    out = readings.latest_readings(readings.flatten_readings(docs)).orderBy("ts_local").collect()
    assert [r["ts"] for r in out] == [dt.datetime(2025, 3, 30, 1, 0)] * 2


def test_later_fetch_corrects_and_null_values_are_dropped(spark):
    early, late = dt.datetime(2025, 2, 1, tzinfo=UTC), dt.datetime(2025, 3, 1, tzinfo=UTC)
    docs = _docs(spark, [
        _doc(5, early, [_month(1, raw=[{"t": "2025-01-01T00:00:00", "v": 100.0},
                                        {"t": "2025-01-01T01:00:00", "v": 100.0}])]),
        _doc(2, late, [_month(1, raw=[{"t": "2025-01-01T00:00:00", "v": 900.0},
                                       {"t": "2025-01-01T01:00:00", "v": None}])]),
        _doc(2, late, [_month(1, raw=[{"t": "2025-01-01T00:00:00", "v": 900.0},
                                       {"t": "2025-01-01T01:00:00", "v": None}])]),
    ])
    out = {r["ts_local"].hour: (r["consumption_kwh"], r["doc_id"])
           for r in readings.latest_readings(readings.flatten_readings(docs)).collect()}
    assert out == {0: (0.9, 2), 1: (0.1, 5)}
    assert readings.meter_readings(docs).count() == 3


def test_vat_rounds_half_away_from_zero(spark):
    feed = spark.createDataFrame(
        [(1, dt.datetime(2025, 1, 2, tzinfo=UTC), i, f"2025-01-01T0{i}:00:00", v, None, None, None, None)
         for i, v in enumerate([1.0, -1.0, 0.0, float("nan"), None])], SCHEMAS["spot_feed"])
    out = [r["price_cents_per_kwh"] for r in prices.spot_prices_with_vat(feed).orderBy("ts_local").collect()]
    assert out == [1.26, -1.26, 0.0]


def test_price_files_read_by_header_name_and_skip_junk(spark):
    landed = dt.datetime(2025, 1, 2, tzinfo=UTC)
    lines = ["unit;value;extra;timeStamp", "c;1,5;x;2025-01-01T00:00:00", "c;abc;x;2025-01-01T01:00:00",
             "c;NaN;x;2025-01-01T02:00:00", "c; ;x;2025-01-01T03:00:00", "c; 2.25 ;x;2025-01-01T04:00:00",
             "c;7;x;2025-01-01 05:00:00", "c;8;x", ""]
    rows = [("p.csv", landed, i, line) for i, line in enumerate(lines)]
    out = prices.price_file_values(spark.createDataFrame(rows, SCHEMAS["price_csv_lines"]))
    got = {r["ts_local"].hour: r["price_cents_per_kwh"] for r in out.collect()}
    assert got == {0: 1.5, 4: 2.25}


def test_zero_energy_gives_null_effective_price_and_ties_trend_up(spark):
    ts = dt.datetime(2025, 1, 1, 10, tzinfo=UTC)
    stored = spark.createDataFrame(
        [("zero", ts, 0.0, 5.0, 0.0), ("tie", ts, 1.0, 7.9, 0.085)], SCHEMAS["stored_costs"])
    out = {r["meter_id"]: r for r in reports.monthly_comparison(reports.costs_from_stored(stored)).collect()}
    assert out["zero"]["effective_price"] is None and out["zero"]["trend"] is None
    assert out["tie"]["effective_price"] == pytest.approx(8.5) and out["tie"]["trend"] == "up"
    verdict = {r["meter_id"]: r for r in reports.compare_contracts(reports.costs_from_stored(stored)).collect()}
    assert verdict["zero"]["savings_percent"] is None and verdict["tie"]["verdict"] == "fixed"


def test_last_days_keeps_midnight_and_future_rows(spark):
    rows = [("m", dt.datetime(2025, 12, 1, 22, 0, tzinfo=UTC), 1.0, 1.0, 1.0),
            ("m", dt.datetime(2025, 12, 1, 21, 0, tzinfo=UTC), 1.0, 1.0, 1.0),
            ("m", dt.datetime(2027, 1, 1, 0, 0, tzinfo=UTC), 1.0, 1.0, 1.0)]
    stored = spark.createDataFrame(rows, SCHEMAS["stored_costs"])
    kept = filters.last_days(stored, 30, dt.date(2026, 1, 1)).count()
    assert kept == 2


def test_price_lookup_bounds_overlap_and_gap(spark):
    fetched = dt.datetime(2025, 3, 1, 12, 0, tzinfo=UTC)
    responses = spark.createDataFrame([(1, fetched, [
        {"startDate": "2025-03-01T13:00:00.000Z", "endDate": "2025-03-01T14:00:00.000Z", "price": 1.0},
        {"startDate": "2025-03-01T13:30:00.000Z", "endDate": "2025-03-01T15:00:00.000Z", "price": 2.0},
        {"startDate": "2025-03-01T16:00:00.000Z", "endDate": "2025-03-01T17:00:00.000Z", "price": 3.0},
    ])], SCHEMAS["price_intervals"])

    def at(h, m=0):
        return dt.datetime(2025, 3, 1, h, m, tzinfo=UTC)

    probes = spark.createDataFrame(
        [(1, at(13)), (2, at(14)), (3, at(13, 45)), (4, at(15, 30)), (5, at(11))], "probe_id long, at timestamp")
    got = {r["probe_id"]: (r["fetch_id"], r["price"]) for r in prices.price_in_force(probes, responses).collect()}
    assert got == {1: (1, 1.0), 2: (1, 2.0), 3: (1, 1.0), 4: (1, None), 5: (None, None)}


def test_price_lookup_ties_go_to_the_greater_fetch_id(spark):
    same = dt.datetime(2025, 3, 1, 12, 0, tzinfo=UTC)

    def response(fetch_id, price):
        return (fetch_id, same, [{"startDate": "2025-03-01T12:00:00.000Z", "endDate": "2025-03-01T13:00:00.000Z",
                                  "price": price}])

    responses = spark.createDataFrame([response(7, 1.0), response(9, 2.0), response(8, 3.0)],
                                      SCHEMAS["price_intervals"])
    probes = spark.createDataFrame([(1, dt.datetime(2025, 3, 1, 12, 30, tzinfo=UTC))], "probe_id long, at timestamp")
    got = [(r["fetch_id"], r["price"]) for r in prices.price_in_force(probes, responses).collect()]
    assert got == [(9, 2.0)]


def test_the_last_response_stays_in_force_whatever_the_time_is_now(spark):
    def interval(hour, price):
        return {"startDate": f"2099-03-01T{hour:02}:00:00.000Z", "endDate": f"2099-03-01T{hour + 1:02}:00:00.000Z", "price": price}

    fetched = dt.datetime(2099, 2, 28, 22, tzinfo=UTC)
    responses = spark.createDataFrame([(1, fetched, [interval(h, float(h)) for h in range(22)])] * 2, SCHEMAS["price_intervals"])
    hours = [fetched + dt.timedelta(hours=h) for h in range(-1, 24)]
    # Many documents fetched in one instant, some of them landed twice.
    probes = [(i, hours[i]) for i in range(25)] + [(100 + i % 300, hours[15]) for i in range(500)]
    rows = prices.price_in_force(spark.createDataFrame(probes, "probe_id long, at timestamp"), responses).collect()
    assert len(rows) == 325
    expected = {0: (None, None), 1: (1, None), 2: (1, None)} | {i: (1, float(i - 3)) for i in range(3, 25)}
    assert {r["probe_id"]: (r["fetch_id"], r["price"]) for r in rows} == expected | {100 + i: (1, 12.0) for i in range(300)}


def test_more_documents_give_more_tasks_and_not_larger_ones(spark, monkeypatch):
    t0 = dt.datetime(2025, 2, 1, tzinfo=UTC)
    docs = _docs(spark, [_doc(i, t0, [_month(1, raw=[{"t": None, "v": float(i)}])], meter=f"m{i % 5}") for i in range(10)])
    monkeypatch.setattr(readings, "DOCUMENTS_PER_TASK", 1)
    latest = readings.consumption_readings(docs)
    assert latest.rdd.getNumPartitions() == 10
    assert {r["meter_id"]: r["doc_id"] for r in latest.collect()} == {f"m{i}": i + 5 for i in range(5)}
