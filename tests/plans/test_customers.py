"""Tests for account matching, reseller scoring and customer segmentation. All names are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallygate.plans.customers import queries, resellers
from tallygate.plans.customers.accounts import match_accounts
from tallygate.plans.customers.segments import with_segments
from tallygate.sources.stored import get_latest_version_path
from tallygate.sources.tables import BARCODES, CUSTOMERS, ORDERS, RESELLER_LABELS
from tests.support import assert_rows, fetch_rows

NAME_VARIANTS = [
    [
        "Noëmi Varkonyi",
        "NOEMI  VARKONYI",
        "Varkonyi, Noe\N{COMBINING DIAERESIS}mi",
        "Noemi Varkoyni",
        "Nomi Varkonyi",
    ],
    [
        "Tobiah d'Arleux",
        "Tobiah Darleux 🎟",
        "Tobia hDarleux",
        "Darlaux Tobiah",
        "Tobiah Darleuxx",
    ],
    ["Tobiah Varkonyi"],
    ["Зоран Милетич", "милетич зоран", "Зоран Милтеич"],
    ["Bo Lind"],
    ["Bo Lund", "Lund Bo"],
    ["ニネ サタト"],
    ["ニレ サタト"],
    [None],
    [None],
    [" "],
    ["🎟"],
]


def compute_roc_auc(scores, labels):
    scores = np.array(scores)
    labels = np.array(labels)
    return (np.sign(scores[labels, None] - scores[~labels]).mean() + 1) / 2


def test_matching_merges_only_variants_of_same_name(any_route):
    accounts = [
        (10 * person_idx + variant_idx, name)
        for person_idx, names in enumerate(NAME_VARIANTS)
        for variant_idx, name in enumerate(names)
    ]
    matched_df = match_accounts(
        any_route.createDataFrame(accounts, "customer_id bigint, customer_name string")
    )
    assert_rows(
        matched_df,
        [
            (customer_id, name, customer_id - customer_id % 10)
            for customer_id, name in accounts
        ],
    )


def test_fuzzy_matching_is_not_transitive(spark):
    name_chain = [
        "Maria",
        "Mario",
        "Marco",
        "Marc",
        "Mark",
        "Mary",
        "Gary",
        "MARY",
        "Garry",
        "Harry",
        "harry",
    ]
    accounts = [
        (customer_id, f"{name} Schmidt") for customer_id, name in enumerate(name_chain)
    ]
    matched_df = match_accounts(
        spark.createDataFrame(accounts, "customer_id bigint, customer_name string")
    )
    # Mary, Harry and Maria, in that order, each form a cluster with the names within edit distance 1.
    assert [row.person_id for row in sorted(matched_df.collect())] == [
        0,
        0,
        2,
        3,
        3,
        3,
        3,
        3,
        8,
        8,
        8,
    ]


def test_matching_meets_precision_and_recall_on_manual_labels(spark, large_dir):
    person_by_customer = dict(
        match_accounts(CUSTOMERS.read(spark, large_dir))
        .select("customer_id", "person_id")
        .collect()
    )
    labeled_pairs = (
        spark.read.parquet(f"{large_dir}/account_reviews.parquet")
        .dropna()
        .drop("review_id")
        .collect()
    )
    outcomes = [
        (person_by_customer[left] == person_by_customer[right], label)
        for left, right, label in labeled_pairs
        if {left, right} <= person_by_customer.keys()
    ]
    predictions, labels = np.array(outcomes).T
    precision = labels[predictions].mean()
    recall = predictions[labels].mean()
    assert precision >= 0.9 and recall >= 0.85, (precision, recall)


def test_people_are_ranked_by_total_tickets_across_accounts(spark, data_dir):
    accounts = (
        queries.customer_account_matching(spark, data_dir)
        .toPandas()
        .set_index("customer_id")
    )
    expected_tickets = fetch_rows(
        data_dir,
        """SELECT customer_id, count(barcode)
           FROM ticket_customers FULL JOIN ticket_orders USING (customer_id) LEFT JOIN barcodes USING (order_id)
           WHERE customer_id IS NOT NULL GROUP BY ALL""",
    )
    assert sorted(accounts.tickets.items()) == sorted(expected_tickets)

    tickets_by_person = accounts.groupby("person_id").tickets
    assert (accounts.person_tickets == tickets_by_person.transform("sum")).all()
    assert (accounts.account_count == tickets_by_person.transform("size")).all()
    assert (
        accounts.person_rank
        == accounts.person_id.map(
            tickets_by_person.sum().rank(method="min", ascending=False)
        )
    ).all()
    for row in queries.duplicate_customer_names(spark, data_dir).collect():
        assert (
            accounts.person_id[row.customer_id]
            == accounts.person_id[row.first_customer_id]
        )


def test_scores_beat_ticket_count_baseline_on_test_set(spark, medium_dir, tmp_path):
    scored_df = queries.reseller_scores(spark, medium_dir, str(tmp_path))
    labels = dict(fetch_rows(medium_dir, "FROM reseller_labels"))
    test_rows = scored_df.filter("label_use = 'test'").collect()
    test_labels = [labels[row.customer_id] for row in test_rows]
    model_auc = compute_roc_auc([row.score for row in test_rows], test_labels)
    baseline_auc = compute_roc_auc([row.tickets for row in test_rows], test_labels)
    assert model_auc >= baseline_auc + 0.03

    metrics = spark.read.parquet(
        get_latest_version_path(spark, f"{tmp_path}/quality")
    ).first()
    assert tuple(metrics) == pytest.approx(
        (len(test_labels), sum(test_labels), model_auc, baseline_auc), abs=1e-3
    )
    features_df = resellers.build_purchase_features(
        ORDERS.read(spark, medium_dir), BARCODES.read(spark, medium_dir)
    )
    rescored_df = resellers.ResellerModel.load(spark, f"{tmp_path}/model").score(
        features_df
    )
    assert_rows(
        rescored_df.select("customer_id", "score"),
        scored_df.select("customer_id", "score"),
    )


def test_holdout_labels_do_not_leak_into_training(spark, small_dir):
    features_df = resellers.build_purchase_features(
        ORDERS.read(spark, small_dir), BARCODES.read(spark, small_dir)
    )
    labels_df = RESELLER_LABELS.read(spark, small_dir)
    flipped_df = labels_df.withColumn(
        "is_reseller", F.expr("is_reseller != (customer_id % 5 = 0)")
    )
    original_model, flipped_model = (
        resellers.ResellerModel.train(resellers.with_labels_and_split(features_df, df))
        for df in (labels_df, flipped_df)
    )
    assert original_model.regression.coefficients.toArray() == pytest.approx(
        flipped_model.regression.coefficients.toArray(), abs=1e-6
    )


def test_every_customer_gets_a_score(spark, awkward_dir):
    scored_df = queries.reseller_scores(spark, awkward_dir)
    expected = fetch_rows(
        awkward_dir,
        """SELECT customer_id, CASE WHEN is_reseller IS NULL THEN 'none'
                                    WHEN customer_id % 5 = 0 THEN 'test' ELSE 'train' END, count(barcode), true
           FROM ticket_orders LEFT JOIN reseller_labels USING (customer_id) LEFT JOIN barcodes USING (order_id)
           WHERE customer_id IS NOT NULL GROUP BY ALL""",
    )
    assert_rows(scored_df.withColumn("score", F.col("score").between(0, 1)), expected)


def test_segmentation_converges_to_compact_clusters(spark, data_dir):
    segments_df = queries.customer_segments(spark, data_dir)
    expected_profiles = fetch_rows(
        data_dir,
        """SELECT customer_id, count(DISTINCT order_id), count(DISTINCT b.seq) FILTER (barcode IS NOT NULL),
                  max(max(ordered_at::DATE)) OVER () - max(ordered_at::DATE)
           FROM ticket_orders LEFT JOIN barcodes b USING (order_id)
           WHERE customer_id IS NOT NULL AND order_id IS NOT NULL AND ordered_at IS NOT NULL GROUP BY customer_id""",
    )
    assert_rows(segments_df.drop("segment"), expected_profiles)

    segments_pdf = segments_df.toPandas()
    features = np.column_stack(
        [
            np.log1p(segments_pdf.order_count),
            np.log1p(segments_pdf.tickets),
            segments_pdf.idle_days,
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segments_pdf.segment) == {0, 1, 2, 3}
    centroids = np.array(
        [features[segments_pdf.segment == segment].mean(axis=0) for segment in range(4)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments_pdf.segment).mean() >= 0.98
    assert (
        squared_distances[np.arange(len(features)), segments_pdf.segment].sum()
        <= 0.6 * (features**2).sum()
    )


def test_identical_profiles_share_one_segment(spark):
    profiles = spark.range(5).selectExpr(
        "id AS customer_id", "2L AS order_count", "3L AS tickets", "0 AS idle_days"
    )
    assert_rows(with_segments(profiles).select("segment"), [(0,)] * 5)
