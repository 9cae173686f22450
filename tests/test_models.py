"""Model tests: holdout accuracy, temporal data leakage, and behaviour on edge-case tables."""

import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderloom.models.anomalies import score_anomalies
from orderloom.models.categories import classify_lines
from orderloom.models.corrections import suggest_corrections
from orderloom.models.demand import segment_suppliers
from orderloom.models.invoices import TRAINING_CUTOFF, predict_lags, score_invoice_holds
from orderloom.schema import INVOICE, INVOICE_LINE, LEDGER_TABLES, LINE, ORDER, SUPPLIER
from orderloom.sources.tables import Ledger, read_ledger
from tests.support.compare import assert_same_rows
from tests.support.rows import feed, make_dataframe, header, invoiced, ledger, values


@pytest.fixture(scope="module")
def large(spark, data_root):
    return read_ledger(spark, str(data_root / "sf0.1"))


def test_hold_scores_rank_held_lines_higher(large):
    scored = score_invoice_holds(large).toPandas()
    n_pos = scored.held.sum()
    n_neg = (~scored.held).sum()
    roc_auc = (
        scored.hold_score.rank()[scored.held].sum() - n_pos * (n_pos + 1) / 2
    ) / (n_pos * n_neg)
    assert scored.hold_score.between(0, 1).all()
    assert scored.hold_score.mean() == pytest.approx(scored.held.mean(), rel=0.2)
    assert roc_auc >= 0.72


def test_lag_predictions_beat_median_baseline(large):
    scored = predict_lags(large).toPandas()
    assert (scored.predicted_days - scored.lag_days).abs().mean() <= 0.9 * (
        scored.lag_days.median() - scored.lag_days
    ).abs().mean()


@pytest.mark.parametrize(
    "model, prediction",
    [(score_invoice_holds, "hold_score"), (predict_lags, "predicted_days")],
)
def test_post_cutoff_outcomes_do_not_leak_into_predictions(
    spark, data_root, model, prediction
):
    original = read_ledger(spark, str(data_root / "sf0.01"))
    is_holdout = F.col("invoice_date") >= TRAINING_CUTOFF
    overrides = {
        "invoice_status": F.lit("Rejected"),
        "invoice_hold_reason": F.lit("Late"),
        "invoice_date": F.date_add("invoice_date", 99),
    }
    invoices = original.invoices.withColumns(
        {
            name: F.when(is_holdout, override).otherwise(F.col(name))
            for name, override in overrides.items()
        }
    )
    altered = Ledger(
        lambda table: invoices if table is INVOICE else original.read(table)
    )
    assert_same_rows(
        *(
            values(model(tables), "invoice_line_id", prediction)
            for tables in (original, altered)
        )
    )


def test_models_return_defaults_without_training_data(spark):
    recent = {
        ORDER: [{"order_date": date(2022, 8, 1)}],
        INVOICE: [{"invoice_date": date(2022, 8, 11)}],
    }
    tables = ledger(spark, {**dict.fromkeys(LEDGER_TABLES, [{}]), **recent})
    assert values(score_invoice_holds(tables)) == [(1, False, 0.5)]
    assert values(predict_lags(tables)) == [(1, 10, 0.0)]
    assert values(classify_lines(tables)) == [(1, None, None)]


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_classifier_meets_accuracy_threshold(spark, data_root, size):
    labelled = (
        classify_lines(read_ledger(spark, str(data_root / size)))
        .dropna(subset="actual_category")
        .toPandas()
    )
    assert (labelled.actual_category == labelled.predicted_category).mean() >= 0.75


def test_classifier_ignores_case_and_handles_unseen_text(spark):
    orders = [
        {"order_description": text} for text in ("Stationery", "Tools", "Abandoned")
    ]
    orders.append({"order_description": "One-off", "order_date": date(2022, 7, 1)})
    texts = [
        (1, "Blue pens"),
        (1, "Paper"),
        (2, "Claw hammer"),
        (4, "CLAW HAMMER x 2"),
        (4, "pens"),
        (4, "???"),
    ]
    lines = [
        {"order_id": order_id, "order_line_description": text}
        for order_id, text in texts
    ]
    hammer, pens, unseen = values(
        classify_lines(ledger(spark, {ORDER: orders, LINE: lines}))
    )
    assert (hammer, pens) == ((4, None, "Tools"), (5, None, "Stationery"))
    assert unseen[2] in ("Stationery", "Tools")


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_segments_explain_at_least_half_of_variance(spark, data_root, size):
    suppliers = segment_suppliers(
        read_ledger(spark, str(data_root / size)).orders
    ).toPandas()
    features = np.log1p(suppliers[["order_count", "mean_total"]].clip(lower=0)).assign(
        idle=suppliers.idle_days
    )
    features = (features - features.mean()) / features.std()
    residuals = features - features.groupby(suppliers.segment).transform("mean")
    assert set(suppliers.segment) == set(range(5))
    assert (residuals**2).to_numpy().sum() <= 0.5 * (features**2).to_numpy().sum()
    assert features.order_count.groupby(suppliers.segment).mean().idxmax() == 0


@pytest.mark.parametrize("count", [1, 4])
def test_suppliers_with_identical_features_share_a_segment(spark, count):
    orders = make_dataframe(
        spark,
        ORDER,
        [{"supplier_id": i, "order_total_amount": -5} for i in range(count)],
    )
    assert values(segment_suppliers(orders), "segment") == [0] * count


def test_injected_anomalies_outrank_credits_and_standing_orders_with_expected_reasons(
    spark,
):
    rng, ids = random.Random(5), range(1, 301)
    prices = [rng.randint(90, 110) for _ in ids]
    tables = {
        SUPPLIER: [{}],
        ORDER: [{} for _ in ids],
        LINE: [
            {"order_id": i, "order_line_amount": price} for i, price in zip(ids, prices)
        ],
        INVOICE: [{"invoice_date": date(2022, 4, rng.randint(1, 7))} for _ in ids],
        INVOICE_LINE: [
            {"invoice_id": i, "order_line_id": i, "invoice_amount": price}
            for i, price in zip(ids, prices)
        ],
    }
    tables[LINE][0]["order_line_amount"] = tables[INVOICE_LINE][0]["invoice_amount"] = (
        1000
    )
    tables[INVOICE_LINE][1]["invoice_amount"] = 500
    tables[INVOICE][2]["invoice_date"] = date(2022, 12, 1)
    tables[ORDER][3]["order_description"] = "Yachts"
    tables[ORDER][4]["supplier_id"] = 404
    tables[INVOICE_LINE][5]["invoice_amount"] = 9
    tables[INVOICE_LINE][6]["invoice_amount"] = -9
    for month in range(24):
        tables[LINE][10 + month]["order_id"] = 11
        tables[INVOICE][10 + month]["invoice_date"] = date(2022, 4, 1) + timedelta(
            30 * month
        )
    ranked = values(
        score_anomalies(ledger(spark, tables)),
        "anomaly_rank",
        "invoice_line_id",
        "main_reason",
    )

    assert [rank for rank, _, _ in ranked] == list(ids)
    assert {invoice_line_id: reason for _, invoice_line_id, reason in ranked[:6]} == {
        1: "amount",
        2: "overbilling",
        3: "timing",
        4: "goods",
        5: "supplier",
        6: "underbilling",
    }


def test_late_invoices_and_orphaned_keys_rank_first_regardless_of_invoices_per_order(
    spark,
):
    invoice_lags = [(order_id, 30 + order_id % 7) for order_id in range(100, 200)]
    invoice_lags += [
        (count, 30 + 14 * i) for count in (19, 20, 60) for i in range(count - 1)
    ]
    invoice_lags = [(19, 3650), (20, 3650), (60, 3650), *invoice_lags]
    ids = range(1, len(invoice_lags) + 1)
    tables = {
        SUPPLIER: [{}],
        ORDER: [
            {"order_id": order_id}
            for order_id in {order_id for order_id, _ in invoice_lags}
        ],
        LINE: [{"order_id": order_id} for order_id, _ in invoice_lags],
        INVOICE: [
            {"invoice_date": date(2022, 3, 5) + timedelta(lag)}
            for _, lag in invoice_lags
        ],
        INVOICE_LINE: [{"invoice_id": i, "order_line_id": i} for i in ids],
    }
    tables[INVOICE_LINE][3]["invoice_id"] = tables[INVOICE_LINE][4]["order_line_id"] = (
        tables[LINE][5]["order_id"]
    ) = 404
    ranked = values(
        score_anomalies(ledger(spark, tables)),
        "anomaly_rank",
        "invoice_line_id",
        "main_reason",
    )

    assert len(ranked) == len(invoice_lags)
    assert sorted(row[1:] for row in ranked[:6]) == list(
        enumerate(["timing"] * 3 + ["link"] * 3, start=1)
    )


def test_ambiguous_dates_use_each_suppliers_usual_format(spark):
    rng = random.Random(6)
    date_formats = {"DAY FIRST LTD": "%d-%m-%Y", "MONTH FIRST INC": "%m-%d-%Y"}
    orders = [
        (
            rng.choice(list(date_formats)),
            date(2022, 1, 1) + timedelta(rng.randrange(365)),
        )
        for _ in range(200)
    ]
    rows = [
        header(
            f"PO{n}",
            supplier_name=name,
            order_date=day.strftime(date_formats[name]),
            sent_at=None,
        )
        for n, (name, day) in enumerate(orders)
    ]
    suggestions = values(
        suggest_corrections(feed(spark, *rows), ledger(spark, {})),
        "src_seq",
        "suggested_value",
        "basis",
    )

    ambiguous = [
        (src_seq, day)
        for src_seq, (_, day) in enumerate(orders, start=1)
        if day.month != day.day <= 12
    ]
    assert suggestions == [
        (src_seq, day.isoformat(), "supplier_habit") for src_seq, day in ambiguous
    ]


def test_parses_unicode_digits_currency_symbols_and_whitespace(spark):
    # The raw amounts are synthetic test data.
    expected = {
        "１８８６０": "18860",
        "٤٠٢": "402",
        "€ 1,044.5o": "1044.50",
        "6\N{NO-BREAK SPACE}040": "6040",
    }
    df = feed(
        spark,
        *(
            header(f"PO{number}", order_total_amount=text)
            for number, text in enumerate(expected)
        ),
    )
    assert (
        dict(
            values(
                suggest_corrections(df, ledger(spark, {})),
                "raw_text",
                "suggested_value",
            )
        )
        == expected
    )


def test_corrections_use_related_rows_and_sent_timestamps(spark):
    # The mistyped values are synthetic test data.
    df = feed(
        spark,
        header(
            "PO1", order_date="03-06-2022", order_total_amount="1,2x0", sent_at=None
        ),
        invoiced(
            "PO1-1",
            order_date="03-JUN-2022",
            order_line_amount="I25o",
            invoice_amount="1250",
            sent_at=None,
        ),
        header(
            "PO2",
            order_date="09.01.2023",
            order_total_amount="7.5o",
            sent_at=datetime(2023, 1, 10),
        ),
        header(
            "PO3",
            order_date="2023-01-09",
            order_total_amount="n/a",
            sent_at=datetime(2023, 1, 10),
        ),
        invoiced("PO4-1", order_line_amount="$400", sent_at=None),
    )
    columns = (
        "src_seq",
        "column_name",
        "loaded_value",
        "suggested_value",
        "basis",
        "differs",
    )
    assert values(suggest_corrections(df, ledger(spark, {})), *columns) == [
        (1, "order_date", "2022-03-06", "2022-06-03", "other_rows", True),
        (1, "order_total_amount", "120", "1250", "only_other_value", True),
        (2, "order_line_amount", "25", "1250", "other_rows", True),
        (3, "order_date", "2023-09-01", "2023-01-09", "sending_time", True),
        (3, "order_total_amount", "75", "7.50", "typing_slip", True),
        (4, "order_total_amount", "0", None, None, False),
        (5, "order_line_amount", "400", "400", "other_rows", False),
    ]
