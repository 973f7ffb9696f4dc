"""Tests for the live transports (with stubbed HTTP calls) and the raw store's checksums and change capture."""

import json
from collections import defaultdict
from datetime import date
from urllib.parse import parse_qsl, urlsplit

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException

from tests.compare import assert_same_rows
from tests.made_up import (
    entry,
    create_df,
    make_fred_body,
    payload,
    make_registry_row,
    reply,
    stored,
    utc,
    write_tables,
)
from tests.plain import checksum, query_records
from tidemark.operators.downloads import (
    plan_downloads,
    request_downloads,
    store_downloads,
)
from tidemark.operators.replies import (
    classify_responses,
    plan_resumption,
    resolve_final_responses,
)
from tidemark.plans.ingest import fetch_api_responses, capture_changes
from tidemark.queries import (
    DEFAULT_RUN,
    fetching,
    fetching_sql,
    raw_store,
    raw_store_sql,
)
from tidemark.sources.publishers import (
    MAX_IN_FLIGHT,
    RetryingClient,
    LiveApiTransport,
    LiveFileTransport,
    HttpResponse,
    send_http_request,
)
from tidemark.sources.warehouse import Warehouse

# Dummy API keys, for tests only.
API_KEYS = {"bls": "made-up-bls-key", "fred": "made-up-fred-key"}


def client(call):
    return RetryingClient(call=call, sleep=lambda seconds: None)


def test_retries_back_off_and_stop_after_five_attempts():
    waits = []
    statuses = iter([None, 429, 500, 503, 502, 200])
    retrying_client = RetryingClient(
        pause=1,
        first_wait=20,
        call=lambda *request: HttpResponse(next(statuses)),
        sleep=waits.append,
    )
    assert [
        response["http_status"] for response in retrying_client.attempts("", {})
    ] == [None, 429, 500, 503, 502]
    assert waits == [1, 20, 40, 70, 70]
    assert len(list(client(lambda *request: HttpResponse(404)).attempts("", {}))) == 1


def test_non_http_urls_are_rejected():
    assert send_http_request(f"file://{__file__}", {}, None, 1) == HttpResponse()


def test_live_fetch_retries_isolates_failures_and_redacts_api_keys(spark):
    attempts_by_url = defaultdict(int)

    def fake_request(url, headers, body, timeout):
        params = json.loads(body) if body else dict(parse_qsl(urlsplit(url).query))
        attempts_by_url[url] += 1
        if params.get("series_id") == "DOWN" or (
            params.get("series_id") == "FLAKY" and attempts_by_url[url] < 5
        ):
            return HttpResponse(500)
        response_body = {
            "status": "REQUEST_SUCCEEDED",
            "Results": {"series": []},
            "observations": [],
            "asked": params,
        }
        return HttpResponse(
            200, "application/json", None, json.dumps(response_body).encode()
        )

    entries = [
        entry(),
        entry(code_name="FLAKY"),
        entry(code_name="DOWN"),
        entry(source="bls"),
        entry(source="bea", dataset="ITA"),
        entry(calc="?"),
    ]
    catalog = create_df(spark, "indicator_catalog", entries)
    transport = LiveApiTransport(API_KEYS, client(fake_request))
    responses = fetch_api_responses(catalog, transport, DEFAULT_RUN)
    assert sorted(
        resolve_final_responses(classify_responses(responses, catalog))
        .select("entry_id", "attempts", "outcome")
        .collect()
    ) == [
        (1, 1, "ok"),
        (2, 5, "ok"),
        (3, 5, "http_error"),
        (4, 1, "ok"),
        (5, 1, "auth_failed"),
    ]
    echoed_params = {
        row.entry_id: json.loads(row.body)["asked"]
        for row in responses.filter("body IS NOT NULL").collect()
    }
    assert (
        echoed_params[1]["api_key"] == "[key]"
        and echoed_params[1]["observation_start"] == "2024-02-01"
    )
    assert echoed_params[4] == {
        "seriesid": ["TEA"],
        "startyear": 2024,
        "endyear": 2026,
        "registrationkey": "[key]",
    }
    assert "made-up" not in repr(responses.collect()) + repr(transport)


def test_exhausted_quota_costs_one_request_per_partition(spark, tmp_path):
    def fake_request(url, headers, body, timeout):
        (tmp_path / json.loads(body)["seriesid"][0]).touch()
        return HttpResponse(
            200,
            "application/json",
            None,
            b'{"status": "REQUEST_NOT_PROCESSED", "message": ["daily threshold"]}',
        )

    catalog = create_df(
        spark,
        "indicator_catalog",
        [entry(source="bls", code_name=f"S{number}") for number in range(300)],
    )
    responses = fetch_api_responses(
        catalog, LiveApiTransport(API_KEYS, client(fake_request)), DEFAULT_RUN
    )
    assert classify_responses(responses, catalog).groupBy(
        "outcome"
    ).count().collect() == [("quota_skip", 300)]
    assert 1 < len(list(tmp_path.iterdir())) <= MAX_IN_FLIGHT


def test_live_downloads_are_conditional_only_if_stored_file_exists(spark, tmp_path):
    def fake_request(url, headers, body, timeout):
        if "page" in url:
            return HttpResponse(200, "text/html", None, b"<html>")
        return (
            HttpResponse(304, content=b"")
            if headers.get("If-None-Match") == '"v1"'
            else HttpResponse(200, "text/csv", '"v1"', b"rows")
        )

    codes = ["KEPT", "LOST", "STALE", "../NEW", "Ж" * 300]
    entries = [
        entry(source="ons", code_name=code, url="https://files.example/a?format=csv")
        for code in codes
    ]
    entries += [
        entry(source="ons", url=f"https://files.example/{name}")
        for name in ("page.xls", "a.pdf")
    ]
    registry_rows = [
        make_registry_row(f"{code}.csv", code_name=code, etag=etag)
        for code, etag in zip(codes, ['"v1"', '"v1"', '"v0"'])
    ]
    plan = plan_downloads(
        create_df(spark, "indicator_catalog", entries),
        create_df(spark, "file_registry", registry_rows),
        date(2026, 1, 15),
        "t",
    )
    files = create_df(
        spark,
        "stored_files",
        [stored("KEPT.csv", b"rows"), stored("STALE.csv", b"old")],
    )
    outcomes = store_downloads(
        request_downloads(plan, files, LiveFileTransport(client(fake_request))),
        str(tmp_path),
    )
    assert [
        row[1:]
        for row in sorted(outcomes.select("entry_id", "action", "reason").collect())
    ] == [
        ("not_modified", None),
        ("refetched", None),
        ("downloaded", None),
        ("downloaded", None),
        ("downloaded", None),
        ("failed", "html"),
        ("skipped", None),
    ]
    written_paths = [path for path in tmp_path.rglob("*") if path.is_file()]
    assert [path.read_bytes() for path in written_paths] == [b"rows"] * 4
    assert all(
        path.is_relative_to(tmp_path / "downloads/ons/xa/price")
        for path in written_paths
    )


def test_interrupted_download_resumes_after_completed_batches(spark, tmp_path):
    call_log = tmp_path / "calls"

    def fake_request(url, headers, body, timeout):
        with call_log.open("a") as log_file:
            print(url, file=log_file)
        if len(call_log.read_text().split()) == 11:
            raise RuntimeError("stopped")
        return HttpResponse(200, "text/csv", None, url.encode())

    requests = spark.range(12).selectExpr(
        "'https://files.example/' || id AS url", "'' AS validator"
    )
    transport = LiveFileTransport(client(fake_request), slice_size=3)
    with pytest.raises(PythonException, match="stopped"):
        transport.download(requests, str(tmp_path / "journal"))
    responses = transport.download(requests, str(tmp_path / "journal")).collect()
    assert len(responses) == 12 and all(
        row.content == row.url.encode() for row in responses
    )
    requested_urls = call_log.read_text().split()
    assert all(requested_urls.count(url) == 1 for url in requested_urls[:6])


def test_response_ids_are_unique_across_runs_and_concurrency_is_configurable(spark):
    def fake_request(url, headers, body, timeout):
        return HttpResponse(
            200, "application/json", None, str(TaskContext.get().partitionId()).encode()
        )

    catalog = create_df(
        spark,
        "indicator_catalog",
        [entry(code_name=f"C{number}") for number in range(20)],
    )
    transport = LiveApiTransport(API_KEYS, client(fake_request), in_flight=1)
    responses = [
        row
        for _ in range(2)
        for row in fetch_api_responses(catalog, transport, DEFAULT_RUN).collect()
    ]
    assert (
        len({row.response_id for row in responses}) == 40
        and len({row.body for row in responses}) == 1
    )


def test_url_query_parameters_match_request_plan(spark, data_dir, duck):
    requests = (
        fetching.request_plan_fred(spark, data_dir)
        .union(fetching.request_plan_bea(spark, data_dir))
        .collect()
    )
    actual = [
        (row.entry_id, *pair)
        for row in requests
        for pair in parse_qsl(urlsplit(row.url).query, keep_blank_values=True)
    ]
    expected_sql = f"SELECT entry_id, param, param_value FROM ({fetching_sql.API_REQUEST_PLAN}) WHERE http_method = 'GET'"
    assert_same_rows(actual, duck.sql(expected_sql).fetchall())


def test_target_paths_are_unique_and_match_prefix_and_extension(spark, data_dir):
    plan_rows = (
        fetching.download_plan(spark, data_dir)
        .filter("target_path IS NOT NULL OR file_ext IS NOT NULL")
        .collect()
    )
    assert len({row.target_path for row in plan_rows}) == len(plan_rows)
    assert all(
        row.target_path.startswith(row.path_prefix)
        and row.target_path.endswith(row.file_ext)
        for row in plan_rows
    )


def test_backlog_over_daily_quota_is_deferred_to_next_day(spark):
    catalog = create_df(spark, "indicator_catalog", [entry(source="bls")]).selectExpr(
        "* EXCEPT (entry_id)", "explode(sequence(1L, 15001L)) AS entry_id"
    )
    plan = plan_resumption(
        catalog,
        resolve_final_responses(
            classify_responses(create_df(spark, "api_responses", []), catalog)
        ),
    )
    actual = plan.filter("entry_id IN (30, 31, 15000, 15001)").select(
        "entry_id", "request_no", "fetch_day"
    )
    assert sorted(actual.collect()) == [
        (30, 1, 1),
        (31, 2, 1),
        (15000, 500, 1),
        (15001, 501, 2),
    ]


def test_sample_checksums_and_audit(spark, data_dir, duck):
    bodies = query_records(
        duck,
        "SELECT DISTINCT response_id, body FROM api_responses WHERE json_valid(body) AND body LIKE '%{%'",
    )
    expected = [
        (row["response_id"], checksum(json.loads(row["body"]))) for row in bodies
    ]
    assert_same_rows(raw_store.payload_checksum(spark, data_dir).collect(), expected)
    mismatches = []
    for row in query_records(duck, "FROM raw_api"):
        meta, body = (
            json.loads(row["payload"])[key] for key in ("meta", "source_data")
        )
        if checksum(body) != meta["checksum"]:
            mismatches.append(
                (
                    row["id"],
                    meta["country"],
                    meta["indicator"],
                    meta["checksum"],
                    checksum(body),
                )
            )
    assert mismatches
    assert_same_rows(raw_store.raw_store_audit(spark, data_dir).collect(), mismatches)


VALID_RESPONSES_SQL = f"""
    SELECT DISTINCT r.*, c.* EXCLUDE (entry_id) FROM api_responses r JOIN indicator_catalog c USING (entry_id)
    JOIN ({fetching_sql.RESPONSE_CLASSIFY}) USING (response_id) WHERE outcome = 'ok' ORDER BY fetched_at, response_id"""


def test_sample_envelopes_contain_body_and_metadata(spark, data_dir, duck):
    envelopes = {
        row.response_id: json.loads(row.payload)
        for row in raw_store.raw_envelope(spark, data_dir).collect()
    }
    responses = query_records(duck, VALID_RESPONSES_SQL)
    assert len(envelopes) == len(responses)
    for row in responses:
        body = json.loads(row["body"])
        settings = {name: row[name] for name in (*entry(), "unit", "sheet_name")}
        meta = {
            **settings,
            "checksum": checksum(body),
            "load_at": row["fetched_at"].isoformat(timespec="microseconds"),
        }
        assert envelopes[row["response_id"]] == {"meta": meta, "source_data": body}


def test_sample_change_capture(spark, data_dir, duck):
    def get_indicator_key(row):
        return row["source"], row["code_name"], row["country"], row["indicator"]

    stored_checksums = {
        get_indicator_key(row): row["checksum"]
        for row in query_records(duck, raw_store_sql.LATEST_API_VINTAGE)
    }
    last_seen, expected = {}, []
    for row in query_records(duck, VALID_RESPONSES_SQL):
        current = checksum(json.loads(row["body"]))
        previous = last_seen.get(
            row["entry_id"], stored_checksums.get(get_indicator_key(row))
        )
        expected.append(
            (
                row["response_id"],
                row["entry_id"],
                current,
                previous,
                current != previous,
            )
        )
        last_seen[row["entry_id"]] = current
    assert_same_rows(raw_store.raw_change_capture(spark, data_dir).collect(), expected)


def test_change_capture_stores_reverted_and_shared_bodies_idempotently(spark, tmp_path):
    body_a = make_fred_body(("2024-01-01", "1"))
    body_b = make_fred_body(("2024-01-01", "2"))
    responses = [
        reply(body, fetched_at=utc(2026, 1, day))
        for day, body in enumerate([body_a, body_a, body_b, body_a], 1)
    ] + [reply(body_a, entry_id=2)]
    warehouse = Warehouse.scratch(
        spark,
        write_tables(tmp_path, raw_api=[payload(body_b, checksum=checksum(body_b))]),
    )
    inputs = create_df(
        spark, "indicator_catalog", [entry(), entry(indicator="Twin")]
    ), create_df(spark, "api_responses", responses)
    for _ in range(2):
        decisions = sorted(capture_changes(warehouse, *inputs, DEFAULT_RUN).collect())
        assert [row.is_stored for row in decisions] == [True, False, True, True, True]
        assert sorted(
            warehouse.read("raw_api").select("id", "response_id").collect()
        ) == [(1, None), (2, 1), (3, 3), (4, 4), (5, 5)]
