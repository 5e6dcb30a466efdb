"""Tests for approximate results: holdout accuracy for the ML models and error bounds for the sketches."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from cardmill.learning.customers import (
    SHARE_COLUMNS,
    customer_segments,
    estimate_credit_scores,
)
from cardmill.learning.disputes import dispute_risk_scores
from cardmill.learning.merchants import predict_merchant_categories
from cardmill.learning.templates import recommend_templates
from cardmill.model.tables import CARDS, CUSTOMERS, DESIGNS, TRANSACTIONS
from cardmill.reports.estimates import (
    approx_amount_quantiles,
    approx_rolling_active_cards,
)
from tests.conftest import Export
from tests.support import rows as make
from tests.support.compare import assert_same_rows, records
from tests.support.model import index_by_key
from tests.support.rows import write_export, write_feed


@pytest.fixture(params=["sample", "large_sample"])
def realistic(request):
    return request.getfixturevalue(request.param)


def to_pandas(df):
    return pd.DataFrame(records(df))


@pytest.fixture(scope="module")
def single_rows(tmp_path_factory):
    """Build an export with one training customer, one holdout merchant and one purchase after the training cutoff."""
    purchase = make.row(
        TRANSACTIONS,
        "x",
        status="POSTED",
        merchant_id="m1",
        authorized_at=datetime(2024, 1, 1),
    )
    tables = {
        "customers": [make.row(CUSTOMERS, "x", credit_score=600)],
        "cards": [make.row(CARDS, "x")],
    }
    return Export(
        write_export(
            tmp_path_factory.mktemp("single"), card_transactions=[purchase], **tables
        )
    )


@pytest.mark.parametrize("name", ["hostile", "single_rows"])
@pytest.mark.parametrize(
    ("job", "column", "highest"),
    [
        (dispute_risk_scores, "risk_score", 1),
        (estimate_credit_scores, "estimated_score", 1000),
        (customer_segments, "segment", 4),
    ],
)
def test_predictions_are_in_range_for_edge_case_data(
    spark, request, name, job, column, highest
):
    predictions = to_pandas(job(spark, request.getfixturevalue(name).folder))[column]
    assert predictions.between(0, highest).all()


def test_predicted_category_is_null_without_training_merchants(spark, single_rows):
    assert predict_merchant_categories(spark, single_rows.folder).collect() == [
        ("m1", "UNCODED", None, None)
    ]


def test_dispute_scores_meet_auc_threshold(spark, realistic):
    scores = to_pandas(dispute_risk_scores(spark, realistic.folder))
    positive_count = scores.is_disputed.sum()
    negative_count = (~scores.is_disputed).sum()
    u_statistic = (
        scores.risk_score.rank()[scores.is_disputed].sum()
        - positive_count * (positive_count + 1) / 2
    )
    assert scores.risk_score.between(0, 1).all()
    assert u_statistic / (positive_count * negative_count) >= 0.78


def test_dispute_scores_ignore_holdout_labels_and_match_after_model_reload(
    spark, sample, tmp_path
):
    scores = records(dispute_risk_scores(spark, sample.folder, tmp_path / "model"))
    assert_same_rows(
        dispute_risk_scores(spark, sample.folder, model_dir=tmp_path / "model"), scores
    )

    opposite_status = {"POSTED": "DISPUTED", "DISPUTED": "POSTED"}
    relabeled_rows = [
        (
            row | {"status": opposite_status.get(row["status"], "CANCELLED")}
            if row["authorized_at"].month in (12, 1)
            else row
        )
        for row in sample.tables["card_transactions"]
    ]
    rescored_df = dispute_risk_scores(
        spark, write_feed(tmp_path / "flipped", TRANSACTIONS, relabeled_rows)
    )
    assert_same_rows(rescored_df, scores, ignore=["is_disputed"])


def test_credit_estimates_outperform_mean_baseline(spark, realistic):
    estimates = to_pandas(estimate_credit_scores(spark, realistic.folder))
    train, holdout = (
        estimates[estimates.split_name == name] for name in ("TRAIN", "HOLDOUT")
    )
    rmse = np.sqrt(((holdout.estimated_score - holdout.known_score) ** 2).mean())
    baseline_rmse = np.sqrt(
        ((train.known_score.mean() - holdout.known_score) ** 2).mean()
    )
    assert (
        len(estimates) == len(realistic.tables["customers"])
        and estimates.estimated_score.between(0, 1000).all()
    )
    assert rmse <= 0.8 * baseline_rmse


def test_credit_estimates_ignore_holdout_scores_and_protected_attributes(
    spark, sample, tmp_path
):
    modified_rows = [
        row
        | {"gender": "X", "nationality": "PT", "first_name": "Sam"}
        | ({"credit_score": 1} if row["onboarded_at"] >= datetime(2023, 1, 1) else {})
        for row in sample.tables["customers"]
    ]
    rerun_df = estimate_credit_scores(
        spark, [sample.folder, write_feed(tmp_path, CUSTOMERS, modified_rows)]
    )
    assert_same_rows(
        rerun_df,
        estimate_credit_scores(spark, sample.folder),
        ignore=["known_score", "split_name"],
    )


def test_segments_have_low_within_cluster_variance(spark, realistic):
    customers = to_pandas(customer_segments(spark, realistic.folder))
    share_cols = list(SHARE_COLUMNS)
    within_sum_squares = (
        (
            (
                customers[share_cols]
                - customers.groupby("segment")[share_cols].transform("mean")
            )
            ** 2
        )
        .sum()
        .sum()
    )
    total_sum_squares = (
        ((customers[share_cols] - customers[share_cols].mean()) ** 2).sum().sum()
    )
    assert (
        set(customers.segment) == set(range(5))
        and (customers.groupby(share_cols).segment.nunique() == 1).all()
    )
    assert within_sum_squares <= 0.42 * total_sum_squares


def test_segmentation_features(spark, hostile):
    cards = index_by_key(hostile.tables["cards"])
    flags_by_customer = defaultdict(list)
    for row in hostile.tables["card_transactions"]:
        if (row["transaction_type"], row["status"]) == ("PURCHASE", "POSTED") and row[
            "card_id"
        ] in cards:
            flags = [
                row["is_online"],
                row["is_contactless"],
                row["is_international"],
                row["installments"] > 1,
            ]
            flags_by_customer[cards[row["card_id"]]["customer_id"]].append(flags)
    expected = [
        {
            "customer_id": customer,
            "purchase_count": len(rows),
            **dict(zip(SHARE_COLUMNS, np.mean(rows, axis=0))),
        }
        for customer, rows in flags_by_customer.items()
    ]
    assert_same_rows(
        customer_segments(spark, hostile.folder), expected, ignore=["segment"]
    )


def test_merchant_categories_meet_accuracy_threshold(spark, realistic):
    merchants = to_pandas(predict_merchant_categories(spark, realistic.folder))
    holdout = merchants[merchants.split_name == "HOLDOUT"]
    assert set(merchants.predicted_code) <= set(
        merchants[merchants.split_name == "TRAIN"].known_code
    )
    assert (holdout.predicted_code == holdout.known_code).mean() >= 0.7


def test_merchant_categories_ignore_holdout_codes(spark, sample, tmp_path):
    code_counts = defaultdict(Counter)
    for row in sample.tables["card_transactions"]:
        code_counts[row["merchant_id"]].update(
            [row["merchant_category_code"]] if row["merchant_category_code"] else []
        )
    expected_labels = [
        {
            "merchant_id": merchant,
            "known_code": min(
                counts, key=lambda code: (-counts[code], code), default=None
            ),
        }
        for merchant, counts in code_counts.items()
        if merchant is not None
    ]
    predictions = records(predict_merchant_categories(spark, sample.folder))
    assert_same_rows(expected_labels, predictions)

    relabeled_rows = [
        (
            row | {"merchant_category_code": "0000"}
            if (row["merchant_id"] or "").endswith(("0", "1"))
            else row
        )
        for row in sample.tables["card_transactions"]
    ]
    rerun_df = predict_merchant_categories(
        spark, write_feed(tmp_path, TRANSACTIONS, relabeled_rows)
    )
    assert_same_rows(rerun_df, predictions, ignore=["known_code", "split_name"])


def choices(tables):
    """Split each customer's chosen templates into training and holdout sets at the cutoff date."""
    cards = index_by_key(tables["cards"])
    templates = index_by_key(tables["design_templates"])
    train = defaultdict(set)
    holdout = defaultdict(set)
    for design in tables["card_designs"]:
        if design["card_id"] in cards and design["template_id"] in templates:
            split = train if design["assigned_at"] < datetime(2023, 10, 1) else holdout
            split[cards[design["card_id"]]["customer_id"]].add(design["template_id"])
    return train, holdout


def ranked_template_ids(df):
    ranked = to_pandas(df).sort_values("pick_rank").groupby("customer_id")
    assert (ranked.pick_rank.max() == ranked.size()).all()
    return ranked.template_id.agg(list).to_dict()


def test_recommendations_outperform_popularity_baseline(spark, large_sample):
    train, holdout = choices(large_sample.tables)
    popularity = Counter(template for chosen in train.values() for template in chosen)
    active_ids = [
        row["template_id"]
        for row in large_sample.tables["design_templates"]
        if row["is_active"]
    ]
    popular_ids = sorted(
        active_ids, key=lambda template: (-popularity[template], template)
    )
    recommendations = ranked_template_ids(
        recommend_templates(spark, large_sample.folder)
    )
    hits = sum(
        bool(holdout[customer] & set(recommendations[customer])) for customer in train
    )
    baseline_hits = sum(
        bool(holdout[c] & set([t for t in popular_ids if t not in train[c]][:5]))
        for c in train
    )
    assert hits >= 1.1 * baseline_hits


def test_recommendations_match_brute_force_scoring(spark, export):
    train = choices(export.tables)[0]
    templates = index_by_key(export.tables["design_templates"])
    smoothed_counts = Counter(
        [*templates, *[template for chosen in train.values() for template in chosen]]
    )
    category_totals = Counter(
        templates[template]["category"] for template in smoothed_counts.elements()
    )

    def get_top_templates(chosen):
        category_affinity = Counter(
            templates[template]["category"] for template in chosen
        )

        def score(template):
            category = templates[template]["category"]
            count = smoothed_counts[template]
            return (
                category_affinity[category] * (count / category_totals[category])
                + count / smoothed_counts.total()
            )

        candidates = [
            key
            for key, template in templates.items()
            if template["is_active"] and key not in chosen
        ]
        return sorted(candidates, key=lambda template: (-score(template), template))[:5]

    assert ranked_template_ids(recommend_templates(spark, export.folder)) == {
        c: get_top_templates(chosen)
        for c, chosen in train.items()
        if get_top_templates(chosen)
    }


def test_recommendations_ignore_holdout_designs(spark, sample, tmp_path):
    train_designs = [
        design
        for design in sample.tables["card_designs"]
        if design["assigned_at"] < datetime(2023, 10, 1)
    ]
    rerun_df = recommend_templates(
        spark, [sample.folder, write_feed(tmp_path, DESIGNS, train_designs)]
    )
    assert_same_rows(rerun_df, recommend_templates(spark, sample.folder))


@pytest.mark.parametrize("name", ["hostile", "large_sample"])
def test_rolling_card_estimates_are_within_error_bounds(spark, request, name):
    export = request.getfixturevalue(name)
    daily_cards = defaultdict(list)
    for row in export.tables["card_transactions"]:
        if row["transaction_type"] == "PURCHASE" and row["status"] != "DECLINED":
            for category in (row["merchant_category_code"] or "NONE", "ALL"):
                daily_cards[row["authorized_at"].date(), category].append(
                    row["card_id"]
                )
    windows = {
        (day, category): [
            card
            for lag in range(30)
            for card in daily_cards.get((day - timedelta(lag), category), [])
        ]
        for day in {day for day, _ in daily_cards}
        for category in {category for _, category in daily_cards}
    }
    result = approx_rolling_active_cards(spark, export.folder).collect()
    assert {(*row[:2], row.purchase_count) for row in result} == {
        (*k, len(v)) for k, v in windows.items() if v
    }
    for row in result:
        exact_count = len(set(windows[row[:2]]))
        assert abs(row.estimated_cards - exact_count) <= max(2, 0.05 * exact_count)


@pytest.mark.parametrize("name", ["hostile", "large_sample"])
def test_quantile_estimates_are_within_error_bounds(spark, request, name):
    export = request.getfixturevalue(name)
    groups = defaultdict(list)
    cards = index_by_key(export.tables["cards"])
    products = index_by_key(export.tables["card_types"])
    for row in export.tables["card_transactions"]:
        product = products.get(cards.get(row["card_id"], {}).get("card_type_id"))
        if (
            product
            and (row["transaction_type"], row["status"]) == ("PURCHASE", "POSTED")
            and row["amount"] > 0
        ):
            category = row["merchant_category_code"] or "NONE"
            groups[
                product["product_class"],
                row["billing_currency"],
                category,
                row["is_online"],
            ].append(row["amount"])
    result = approx_amount_quantiles(spark, export.folder).collect()
    assert sorted(row[:4] for row in result) == sorted(groups)
    for row in result:
        amounts = sorted(groups[row[:4]])
        count = len(amounts)
        tolerance = 0.002 * len(amounts) + 1
        assert (row.purchase_count, row.max_amount) == (count, amounts[-1])
        for quantile, estimate in (
            (0.5, row.p50_amount),
            (0.9, row.p90_amount),
            (0.99, row.p99_amount),
        ):
            min_rank = bisect_left(amounts, estimate) + 1
            max_rank = bisect_right(amounts, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )
