from __future__ import annotations

from datetime import datetime
from unittest.mock import Mock

from holdfast.models.classifiers import TreeEnsemble
from holdfast.models.registry import CHAMPION, WritableModelRegistry
from holdfast.models.trees import Node
from holdfast.plans import features, retraining, training
from holdfast.plans.settings import CHURN_MONITOR, MODEL_NAME
from tests.helpers import create_df, write_table


def make_tenure_model(new_customer_score: float) -> TreeEnsemble:
    split = Node("tenure_months", 0.0, None, True, 1, 2, cover=2)
    stump = [split, Node(leaf_value=new_customer_score), Node(leaf_value=0.0)]
    return TreeEnsemble(0.0, [stump], {"tenure_months": "bigint"})


def test_features_are_computed_once_for_champion_and_retrained_model(
    spark, warehouse, tmp_path, monkeypatch
):
    # The customers and drift metrics are synthetic.
    day = datetime(2025, 6, 1)
    customer_ids = [f"c{i}" for i in range(12)]
    customers = [(customer_id, i % 2) for i, customer_id in enumerate(customer_ids)]
    labels = [
        (customer_id, "No" if i % 2 else "Yes", day, "train" if i < 8 else "val")
        for i, customer_id in enumerate(customer_ids)
    ]
    labels += [("unlabelled", None, day, "val"), ("unknown", "Yes", day, "val")]
    write_table(tmp_path, "customers", "customer_id tenure_months", *customers)
    write_table(tmp_path, "churn_labels", "customer_id churn label_date split", *labels)
    write_table(
        tmp_path, "service_tickets", "customer_id loaded_at", (customer_ids[0], day)
    )

    mock_fit = Mock(side_effect=[make_tenure_model(-1.0), make_tenure_model(1.0)])
    monkeypatch.setattr(training, "fit_boosted_trees", mock_fit)
    registry = WritableModelRegistry(warehouse)
    training.train_champion(
        registry, training.prepare_churn_examples(spark, str(tmp_path)), "First.", "a"
    )
    write_table(warehouse.path, "model_trees", "model_id")
    champion_id = registry.load(MODEL_NAME, CHAMPION).model_id
    model_col, window_col = CHURN_MONITOR.group
    schema = f"{model_col} string, {window_col} date, column_name string, psi double, test_pvalue double"
    drift_df = create_df(
        spark, schema, [(champion_id, day.date(), "tenure_months", 0.5, 0.0)]
    )
    monkeypatch.setattr(retraining, "current_drift", Mock(return_value=drift_df))
    features_spy = Mock(wraps=features.computed_features)
    monkeypatch.setattr(features, "computed_features", features_spy)

    (result,) = retraining.drift_triggered_retrain(
        spark, str(tmp_path), registry_dir=warehouse.path
    ).collect()
    assert tuple(result) == (champion_id, 1, True, 2, 5, 0.0, 1.0)
    assert features_spy.call_count == 1
