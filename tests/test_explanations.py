"""Tests for prompts, model replies and highlights. All model replies are synthetic."""

from __future__ import annotations

import json
import random
from hashlib import sha256

import pytest

from ledgerloom import (
    Analysis,
    HostedModel,
    RecordedModel,
    Service,
    Settings,
    Thresholds,
    Warehouse,
    tables,
)
from ledgerloom.operators.explanations import (
    with_detection_explanation,
    with_signal_texts,
)
from ledgerloom.operators.replies import (
    parse_executive_replies,
    parse_highlight_replies,
)
from ledgerloom.plans import narration
from ledgerloom.plans.results import rebuild_results
from ledgerloom.queries import explanations
from ledgerloom.queries.reports import executive_report
from ledgerloom.sources.journal import Journal
from tests.support import (
    NOW,
    company,
    make_df,
    make_highlight,
    make_timestamp,
    month,
    make_monthly_lines,
    records,
    make_registered_anomaly,
    make_reply,
    make_raw_report,
    make_view_request,
    make_kpi_key,
    values,
)

RISING_LINES = make_monthly_lines(
    [100, 200, 900, 90_000], description='Şen "Ajans"\n{x}'
)


def make_bilingual_reply_body(turkish, english):
    return json.dumps({"tr_explanation": turkish, "en_explanation": english})


def extract_embedded_json(prompt):
    (document,) = [
        json.loads(line) for line in prompt.split("\n") if line.startswith(("{", "["))
    ]
    return document


def run_highlight_generation(warehouse, model, **options):
    with warehouse.transaction() as tx:
        return narration.generate_highlights(tx, Analysis(tx), model, NOW, **options)


def test_reply_parsing_handles_code_fences_plain_text_and_errors(spark):
    cases = {
        make_bilingual_reply_body(" a ", "b"): ("json", " a ", "b"),
        f"\N{NO-BREAK SPACE}```json\n{make_bilingual_reply_body('a', 'b')}\n```\nAnything else?": (
            "json",
            "a",
            "b",
        ),
        f"```{make_bilingual_reply_body('a', None)}": ("json", "a", ""),
        make_bilingual_reply_body(5, ["b"]): ("json", "", ""),
        f"{make_bilingual_reply_body('a', 'b')} Done.": (
            "text",
            f"{make_bilingual_reply_body('a', 'b')} Done.",
            "",
        ),
        "```\nplain\n```": ("text", "\nplain\n", ""),
        "12 fatura gecikti": ("text", "12 fatura gecikti", ""),
        '{"tr_explanation": "cut': ("text", '{"tr_explanation": "cut', ""),
        "```": ("text", "", ""),
        " ": ("text", "", ""),
        f"[{make_bilingual_reply_body('a', 'b')}]": ("error", None, None),
        "null": ("error", None, None),
        None: ("error", None, None),
    }
    replies_df = make_df(
        spark,
        tables.MODEL_REPLIES,
        [make_reply(reply_id, body, error="x") for reply_id, body in enumerate(cases)],
    )
    parsed_rows = values(
        parse_highlight_replies(replies_df),
        "reply_id",
        "outcome",
        "tr_explanation",
        "en_explanation",
        "error",
    )
    assert [row[1:4] for row in parsed_rows] == list(cases.values())
    assert all(
        (error is not None) == (outcome == "error")
        for _, outcome, _, _, error in parsed_rows
    )


def test_reply_parsing_matches_json_loads(spark):
    def parse_with_stdlib(text):
        try:
            value = json.loads(text, parse_constant=int)
        except ValueError:
            return "text", text
        if not isinstance(value, dict):
            return "error", None
        return "json", (
            explanation
            if isinstance(explanation := value.get("tr_explanation"), str)
            else ""
        )

    fragments = [
        *'[{}],:" 1\\s\t',
        '"tr_explanation":',
        '"s"',
        '"seal":',
        '],"a":[',
        ',"a":1',
        "01",
        "null",
        "NaN",
        "'a'",
    ]
    rng, texts = random.Random(0), set()
    while len(texts) < 5000:
        base_text = rng.choice(
            ["", '"a"', "[1]", '{"x": [{}], "tr_explanation": "\\"\\u015f\\\\"}']
        )
        offset = rng.randint(0, len(base_text))
        texts.add(
            (
                base_text[:offset]
                + "".join(rng.choices(fragments, k=rng.randrange(4)))
                + base_text[offset:]
            ).strip()
        )
    parsed_df = parse_highlight_replies(
        make_df(spark, tables.MODEL_REPLIES, [{"body": text} for text in texts])
    )
    assert values(parsed_df, "body", "outcome", "tr_explanation") == [
        (text, *parse_with_stdlib(text)) for text in sorted(texts)
    ]


def test_oversized_reply_is_parsed_or_errors_without_plain_text_fallback(spark):
    nested_array_sql = "repeat('[', 5000) || repeat(']', 5000)"
    oversized_fields = [
        ("'en_explanation'", f"""'"' || repeat('x', {129 << 20} + int(id)) || '"'"""),
        ("'notes'", nested_array_sql),
        ("'count'", "repeat('7', 5000)"),
        ("'en_explanation'", nested_array_sql),
        ("repeat('k', 60000)", "'1'"),
    ]
    body_exprs = [
        f"""'{{"tr_explanation": "a", "' || {key} || '": ' || {value} || '}}'"""
        for key, value in oversized_fields
    ]
    body_sql = f"elt(int(id) + 1, {', '.join(body_exprs)}) AS body"
    replies_df = spark.range(len(body_exprs), numPartitions=1).selectExpr(
        "id", body_sql, "string(NULL) AS error"
    )
    parsed_df = parse_highlight_replies(replies_df).selectExpr(
        "id", "outcome", "tr_explanation", "length(en_explanation) AS length"
    )
    assert [row[1:] for row in sorted(parsed_df.collect())] == [
        ("json", "a", 129 << 20),
        ("json", "a", 0),
        ("json", "a", 0),
        ("error", None, None),
        ("error", None, None),
    ]
    ((source, error),) = values(
        parse_executive_replies(replies_df.where("id = 1")), "source", "error"
    )
    assert source == "itemised" and "too large" in error


def test_highlight_generation_prioritizes_by_severity_and_retries_failures(
    spark, warehouse_with
):
    warehouse = warehouse_with(ledger_lines=RISING_LINES)

    def make_recorded_model(*replies):
        return RecordedModel(make_df(spark, tables.MODEL_REPLIES, list(replies)))

    model = make_recorded_model(
        make_reply(1, make_bilingual_reply_body("a", "b"), 4),
        make_reply(2, None, 4, error="busy"),
        make_reply(3, "yalnız", 3),
    )
    assert values(
        run_highlight_generation(warehouse, model, batch_size=2),
        "queue_rank",
        "month",
        "outcome",
    ) == [
        (1, month(4), "failed"),
        (2, month(3), "stored"),
    ]
    assert values(warehouse.read(tables.FAILED_HIGHLIGHTS), "month", "error") == [
        (month(4), "busy")
    ]

    retry_df = run_highlight_generation(
        warehouse,
        make_recorded_model(
            make_reply(4, make_bilingual_reply_body("a", "b"), 4),
            make_reply(5, make_bilingual_reply_body("", ""), 2),
        ),
    )
    assert values(retry_df, "month", "outcome") == [
        (month(2), "empty"),
        (month(4), "stored"),
    ]
    assert warehouse.read(tables.FAILED_HIGHLIGHTS).isEmpty()
    stored_df = warehouse.read(tables.ANOMALY_HIGHLIGHTS)
    assert values(stored_df, "language", "text") == [
        ("en", "b"),
        ("tr", "a"),
        ("tr", "yalnız"),
    ]
    assert len(set(values(stored_df, "highlight_id"))) == 3


def test_generates_highlights_without_a_model(warehouse_with):
    lines = make_monthly_lines(
        [-2000, 82_000], description="Ajans"
    ) + make_monthly_lines([5, 0], company_id="other")
    assert values(
        run_highlight_generation(warehouse_with(ledger_lines=lines), None),
        "highlight_en",
    ) == [
        "In 2022-02, marketing came to 0 TL, after 5 TL before.",
        "In 2022-02, marketing came to 82k TL, after -2k TL before. The largest part is from Ajans: 82k TL (100.0%).",
    ]


def test_highlights_and_executive_reports_store_prompt_digest(
    spark, data_with, tmp_path
):
    data = data_with(
        ledger_lines=RISING_LINES[:2],
        model_replies=[make_reply(1, make_bilingual_reply_body("a", "b"), 2)],
    )
    prompts = dict(values(explanations.prompt_table(spark, data), "kind", "prompt"))
    executive_report(spark, data, str(tmp_path))
    explanations.generate_highlights(spark, data, str(tmp_path))
    for table, kind in (
        (tables.ANOMALY_HIGHLIGHTS, "highlight"),
        (tables.EXECUTIVE_REPORTS, "executive"),
    ):
        digests = values(Warehouse(spark, str(tmp_path)).read(table), "prompt_digest")
        assert digests == [sha256(prompts[kind].encode()).hexdigest()] * 2


def test_refresh_removes_all_stale_highlights(spark, data_with, tmp_path):
    late_lines = make_monthly_lines(
        [1, 600, 5, None, 10**7], source_report_id=2
    ) + make_monthly_lines([0, 0, -5], source_report_id=2)
    data = data_with(
        raw_reports=[make_raw_report(2, ingested_at=make_timestamp(9))],
        ledger_lines=make_monthly_lines([100, 300, 9000, 90_000]) + late_lines,
        anomaly_highlights=[
            make_highlight(month_number, language, "old")
            for month_number in range(1, 7)
            for language in ("en", "de")
        ],
        model_replies=[make_reply(1, "yeni", 2)],
    )
    refreshed_df = explanations.outdated_highlights(spark, data, str(tmp_path))
    assert values(
        refreshed_df,
        "month",
        "old_value",
        "value",
        "dropped",
        "outcome",
        "highlight_tr",
        "highlight_en",
    ) == [
        (month(1), 100, 101, 2, "withdrawn", None, None),
        (month(2), 300, 900, 2, "stored", "yeni", None),
        (month(5), None, 10**7, 2, "failed", None, None),
    ]
    stored_df = Warehouse(spark, str(tmp_path), data).read(tables.ANOMALY_HIGHLIGHTS)
    unchanged_rows = [
        (month(month_number), "old", make_timestamp(1))
        for month_number in (3, 3, 4, 4, 6, 6)
    ]
    assert values(stored_df, "month", "text", "created_at") == [
        (month(2), "yeni", NOW),
        *unchanged_rows,
    ]
    assert explanations.outdated_highlights(spark, data, str(tmp_path)).isEmpty()


def test_merging_replies_upserts_each_language_independently(spark, warehouse_with):
    existing_highlights = [
        make_highlight(1, "tr", "eski", highlight_id=1),
        make_highlight(1, "de", "alt", highlight_id=2),
    ]
    warehouse = warehouse_with(
        anomaly_register=[make_registered_anomaly(1)],
        anomaly_highlights=existing_highlights,
    )
    replies = [
        make_reply(1, make_bilingual_reply_body("bir", "one"), day=3),
        make_reply(2, make_bilingual_reply_body("", "two"), day=4),
        make_reply(3, None, day=5),
    ]
    replies += [
        make_reply(4, "x", number=9),
        make_reply(4, "x", number=9),
        make_reply(5, "x", kind="detection", day=9),
    ]
    for _ in range(2):
        with warehouse.transaction() as tx:
            narration.merge_highlight_replies(
                tx, make_df(spark, tables.MODEL_REPLIES, replies)
            )
    highlights = values(
        warehouse.read(tables.ANOMALY_HIGHLIGHTS), "highlight_id", "text", "created_at"
    )
    assert highlights[:2] == [
        (1, "bir", make_timestamp(1)),
        (2, "alt", make_timestamp(1)),
    ]
    assert [row[1:] for row in highlights[2:]] == [("two", make_timestamp(3))]
    assert values(warehouse.read(tables.UNMATCHED_REPLIES), "reply_id") == [4]


def test_detection_explanation_falls_back_to_rule_on_model_failure(warehouse_with):
    def fake_model(prompt):
        if "Value: 200.00" in prompt:
            raise TimeoutError("too slow")
        return f" {prompt}\n"

    warehouse = warehouse_with(ledger_lines=RISING_LINES[:3])
    analysis = Analysis(warehouse, Settings(Thresholds(rolling=12.5)))
    explained_df = narration.explain_detections(
        analysis, HostedModel(Service(fake_model, attempts=1), warehouse)
    )
    (_, echoed_prompt), (source, fallback_text) = values(
        explained_df, "source", "explanation"
    )
    assert source == "rule" and "100.0%" in fallback_text
    assert echoed_prompt == echoed_prompt.strip()
    assert all(
        part in echoed_prompt
        for part in (
            "marketing",
            "2022-03",
            "900.00",
            "150.00",
            "500.0%",
            "10.61",
            "12.5%",
            "N/A",
        )
    )


def test_anomaly_without_signals_gets_default_explanation(spark):
    no_signals_df = with_signal_texts(
        make_df(spark, tables.ANOMALIES, [make_kpi_key()])
    ).selectExpr("*", "string(NULL) AS body")
    assert values(with_detection_explanation(no_signals_df), "explanation")[
        0
    ].startswith("This anomaly was stored")


def test_service_rejects_non_text_response_and_zero_concurrency(spark, warehouse_with):
    prompt_df = spark.sql("SELECT 1 AS id, 'hello' AS prompt")
    journal = Journal(warehouse_with(), "greetings")
    response_df = Service(lambda text: None).ask(prompt_df, "prompt", journal)
    assert values(response_df, "body", "error") == [
        (None, "Expected text but got NoneType")
    ]
    with pytest.raises(ValueError):
        Service(str, concurrency=0)


def test_prompts_embed_their_data_as_valid_json(spark, data_with):
    rows = records(
        explanations.prompt_table(spark, data_with(ledger_lines=RISING_LINES[:2]))
    )
    prompts = {row["kind"]: row["prompt"] for row in rows}
    record = extract_embedded_json(prompts["highlight"])
    assert record["company"] == {"name": "Unknown", "business_model": None}
    assert record["evidence_sample"] == [
        {
            "date": "2022-02-01",
            "description": RISING_LINES[0]["description"],
            "customer": None,
            "amount": 200,
        }
    ]
    assert "Şen" in prompts["highlight"]
    assert [
        entry["change_text"] for entry in extract_embedded_json(prompts["executive"])
    ] == ["%100.0"]
    assert all(
        part in prompts["executive"]
        for part in ("Unknown", "Şubat 2022", "report_tr", "narrative_en")
    )


def test_prompt_export_writes_one_document_per_requested_month_without_modifying_tables(
    spark, data_with, tmp_path
):
    requests = [
        make_view_request(1, "2022-02"),
        make_view_request(2, "2022-02-09"),
        make_view_request(3, "2022-01"),
        make_view_request(4, "soon"),
    ]
    data = data_with(
        companies=[company()], ledger_lines=RISING_LINES, view_requests=requests
    )
    exported_df = explanations.prompt_export(spark, data, str(tmp_path))
    assert values(exported_df, "prompt_count", "metric_names") == [
        (1, []),
        (3, ["marketing"]),
    ]

    output_lines = sorted(
        line
        for path in tmp_path.rglob("part-*")
        for line in path.read_text("utf-8").splitlines()
    )
    assert output_lines == values(exported_df, "export_json")
    normal_month, anomalous_month = map(json.loads, output_lines)
    assert (
        normal_month["anomaly_highlight_prompts"]
        == extract_embedded_json(normal_month["executive_report_prompt"])
        == []
    )
    (entry,) = anomalous_month["anomaly_highlight_prompts"]
    assert entry["payload"] == extract_embedded_json(entry["prompt"])
    assert anomalous_month["anomaly_detection_prompts"][0]["signals"]["yoy_pct"] is None
    assert not (tmp_path / "commits").exists()
