import json

from varda.operators.series import MEASURES
from varda.sources.payloads import unnest_hourly


def _payload(times, measures=MEASURES, short=None, drop=None):
    hourly = {"time": times}
    for m in measures:
        if m == drop:
            continue
        values = [1.0] * len(times)
        if m == short:
            values = values[:-1]
        hourly[m] = values
    hourly[MEASURES[0]] = [None] + [2.5] * (len(times) - 1) if drop != MEASURES[0] and short != MEASURES[0] else hourly.get(MEASURES[0])
    return json.dumps({"latitude": 1.0, "hourly": hourly})


def test_unnest_and_quarantine(spark):
    # Archive responses invented for the test: one good, one truncated, one with an
    # impossible date, one with a short array and one missing a measure.
    good = _payload(["2024-02-28T23:00", "2024-02-29T00:00"])
    rows = [
        (1, 10, good),
        (2, 10, good[:40]),
        (3, 10, _payload(["2023-02-29T00:00"])),
        (4, 10, _payload(["2024-01-01T00:00", "2024-01-01T01:00"], short="cloud_cover")),
        (5, 10, _payload(["2024-01-01T00:00"], drop="pressure_msl")),
    ]
    df = spark.createDataFrame(rows, "payload_id long, station_id long, payload string")
    flat, quarantine = unnest_hourly(df, ["payload_id", "station_id"], "payload", MEASURES)
    got = flat.orderBy("ts").collect()
    assert [r["payload_id"] for r in got] == [1, 1]
    assert got[0][MEASURES[0]] is None and got[1][MEASURES[0]] == 2.5
    assert str(got[1]["ts"]) == "2024-02-29 00:00:00"
    reasons = {r["payload_id"]: r["reason"] for r in quarantine.collect()}
    assert reasons == {2: "unparsable", 3: "bad_time", 4: "length_mismatch", 5: "missing_measure"}
