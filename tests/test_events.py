import pytest

from healthlens.operators import extract as X
from healthlens.operators import timeseries as W
from healthlens.sources import events as EV

from events_xml import IO, RESOURCE, diag, frame, query_processing, raw_row, SYSTEM

SERVER = "test-sql-02"  # made-up server name


def test_quarantine_reasons(spark):
    good = diag("2026-10-12T00:45:40.999Z", SYSTEM)
    rows = [
        raw_row(SERVER, good),
        raw_row(SERVER, good[:-20]),  # deliberately cut off for the test
        raw_row(SERVER, good.replace("00:45:40.999Z", "00:45:40.999+00")),
        raw_row(SERVER, "<other/>"),
        raw_row(SERVER, '<other timestamp="2026-10-12T00:45:40.999Z"/>'),
        raw_row(SERVER, good + "<junk"),
    ]
    raw = frame(spark, rows)
    reasons = sorted(r["reason"] for r in EV.event_quarantine(raw).collect())
    assert reasons == ["timestamp", "timestamp", "xml", "xml", "xml"]
    assert EV.event_scan(raw).count() == 1


def test_scan_plus_quarantine_is_everything(spark, data_dir):
    raw = EV.read_raw_events(spark, f"{data_dir}/sf0.01/raw_events.parquet")
    assert EV.event_scan(raw).count() + EV.event_quarantine(raw).count() == raw.count()


START = '<event name="d" timestamp="2026-10-12T00:45:40.999Z">'


@pytest.mark.parametrize("children, component", [
    (f"<data name='data'><value>{SYSTEM}</value></data>", "system"),
    (f'<data name="data"><value><!-- first --> {RESOURCE}</value></data>', "resource"),
    (f'<data name="data"/><data name="data"><value>{SYSTEM}</value></data>', None),
    (f'<data name="data"/><data name="x"><value>{SYSTEM}</value></data>', None),
    (f'<data name="state"><value>3</value></data><data name="data"><value>{IO}</value></data>', "ioSubsystem"),
    ('<data name="data"><value><events><event name="x"/></events></value></data>', None),
])
def test_component_is_the_first_payload_of_the_first_data_child(spark, children, component):
    raw = frame(spark, [raw_row(SERVER, f"{START}{children}</event>")])
    assert [r.component for r in X.parse_diagnostics(raw).collect()] == [component]
    assert X.sample_rows(raw).count() == (component is not None)


def test_texts_in_attributes_stay_as_they_are(spark):
    # Made-up statement that reads like an attribute whose name differs in case.
    command = "UPDATE t SET Value = 'x', Waits = 'y'"
    requests = f'<cpuIntensiveRequests><request Command="other" sessionId="7" command="{command}"/></cpuIntensiveRequests>'
    raw = frame(spark, [raw_row(SERVER, diag("2026-10-12T00:45:40.999Z", query_processing(requests=requests)))])
    assert [(r.session_id, r.command) for r in X.cpu_requests(X.sample_rows(raw)).collect()] == [(7, command)]


def test_metrics_and_lists_of_one_sample(spark):
    requests = '<cpuIntensiveRequests><request sessionId="9" cpuTimeMs="5"/></cpuIntensiveRequests>'
    payloads = [SYSTEM, RESOURCE, IO, query_processing([("X", 3, 30), ("X", 1, 10)], requests)]
    samples = X.sample_rows(frame(spark, [raw_row(SERVER, diag("2026-10-12T00:45:40.999Z", p)) for p in payloads]))
    assert [tuple(r)[2:] for r in X.resource_metrics(samples).collect()] == [(0, 0)]
    assert [tuple(r)[2:] for r in X.io_metrics(samples).collect()] == [(0, 1, 6)]
    assert [tuple(r)[2:] for r in X.pending_io_requests(samples).collect()] == [(250, "data/a.dat", 8192, "0x10")]
    fragments = {name: [r[2] for r in X.fragment_table(samples, name).collect()] for name in X.FRAGMENTS}
    assert fragments["long_pending_requests"] == [IO[IO.index("<longest"):IO.index("</ioSubsystem>")]]
    assert fragments["cpu_intensive_requests_list"] == [requests] and fragments["blocked_process_report"] == []
    assert fragments["top_waits_list"][0].count("<wait ") == 2
    # Two appearances at one time are taken by their levels.
    waits = W.wait_sequence(X.wait_details(samples)).orderBy("rn").collect()
    assert [(r.rn, r.average_wait_time) for r in waits] == [(1, 1), (2, 3)]
