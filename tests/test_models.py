"""Tests for stored models, stage transitions and fallback to rule-based scoring."""

import math
import random

import pytest

from tests.support import at, make_df, collect_by_key, write_table
from tickloom.errors import NoProductionModelError
from tickloom.jobs.registry import gate_latest_versions
from tickloom.model import promotion, scoring
from tickloom.model.registry import ModelRegistry
from tickloom.model.trees import Node, TreeModel
from tickloom.model.versions import require_production
from tickloom.plans import models
from tickloom.schemas import (
    API_REQUESTS_SCHEMA,
    FEATURE_HISTORY_SCHEMA,
    MODEL_VERSIONS_SCHEMA,
    RUN_METRICS_SCHEMA,
    STAGE_REQUESTS_SCHEMA,
)

STUMP = [
    Node(0, 0, "momentum_1m", 0.0, 5, 3),
    Node(0, 5, leaf_value=-1.0),
    Node(0, 3, leaf_value=2.0),
]


def version(
    number: int, stage: str, nodes=STUMP, name: str = "price_direction"
) -> tuple:
    return (
        name,
        number,
        stage,
        f"{name}-{number}",
        0,
        "READY",
        nodes and [node._asdict() for node in nodes],
    )


def test_split_goes_left_at_threshold_and_treats_null_as_zero(spark):
    features_df = make_df(
        spark,
        [{"momentum_1m": momentum} for momentum in (0.0, None, 1e-9)],
        FEATURE_HISTORY_SCHEMA,
    )
    model = TreeModel([Node(7, 0, leaf_value=0.5), *STUMP])
    scored = features_df.select(model.staged_margins(), model.probability()).collect()
    assert [margins for margins, _ in scored] == [[-1, -0.5], [-1, -0.5], [2, 2.5]]
    assert scored[2][1] == pytest.approx(1 / (1 + math.exp(-2.5)))


def test_scores_tree_with_many_leaves(spark):
    splits = [
        Node(0, 2 * i, "trade_count_5m", i, 2 * i + 1, 2 * i + 2) for i in range(150)
    ]
    leaves = [Node(0, min(2 * i + 1, 300), leaf_value=float(i)) for i in range(151)]
    model = TreeModel([*splits, *leaves, Node(1, 0, leaf_value=0.5)])
    features_df = make_df(
        spark,
        [{"trade_count_5m": count} for count in range(151)],
        FEATURE_HISTORY_SCHEMA,
    )
    assert features_df.select(model.staged_margins()).collect() == [
        ([count, count + 0.5],) for count in range(151)
    ]


@pytest.mark.parametrize(
    "nodes", [STUMP[:2], STUMP[1:], [Node(0, 0, "momentum_1m", 0.0, 0, 0)]]
)
def test_rejects_malformed_trees(nodes):
    with pytest.raises(ValueError, match="damaged"):
        TreeModel(nodes)


def test_fallback_rule(spark):
    features_df = make_df(spark, [(0.0024,), (-0.02,), (None,)], "momentum_1m double")
    scored_df = scoring.round_scores(scoring.score_by_rule(features_df)).select(
        "prediction", "confidence", "probability"
    )
    assert scored_df.collect() == [
        ("UP", 0.62, 0.62),
        ("DOWN", 0.95, 0.05),
        ("UP", 0.5, 0.5),
    ]


def test_unloadable_champion_does_not_fall_back_to_older_version(spark, tmp_path):
    features = [
        (i, "A", 100.0 + i % 2, -0.002, 1.0, 1.0, 1, 1.0, at(i)) for i in range(4)
    ]
    write_table(tmp_path, "feature_history", features, FEATURE_HISTORY_SCHEMA)
    write_table(
        tmp_path,
        "model_versions",
        [version(1, "Production"), version(2, "Production", [])],
        MODEL_VERSIONS_SCHEMA,
    )
    write_table(tmp_path, "stage_requests", [], STAGE_REQUESTS_SCHEMA)
    write_table(
        tmp_path,
        "api_requests",
        [(1, at(5), None, "predict", "a")],
        API_REQUESTS_SCHEMA,
    )
    write_table(tmp_path, "listed_symbols", [("A",)], "symbol string")
    data_dir = str(tmp_path)
    assert models.prediction_serving_job(spark, data_dir).collect() == [
        (1, "A", "DOWN", 0.6, 0.4, "fallback-v0")
    ]
    assert models.batch_model_scores(spark, data_dir).isEmpty()
    assert models.early_stopping_curve(spark, data_dir).isEmpty()
    assert sorted(models.stream_model_refresh(spark, data_dir).collect()) == [
        (i, None, None) for i in range(4)
    ]


def test_require_production_raises_without_production_version(spark):
    versions_df = make_df(
        spark,
        [version(1, "Staging"), version(4, "Production", name="other")],
        MODEL_VERSIONS_SCHEMA,
    )
    assert require_production(versions_df, "other") == 4
    with pytest.raises(NoProductionModelError, match="price_direction"):
        require_production(versions_df)


def test_gate_promotes_on_auc_tie_and_stages_other_challengers(spark, tmp_path):
    challenger_aucs = {"tie": 0.6, "worse": 0.59, "unrated": None}
    stages = {1: "Production", 2: "Production", 3: "None"}
    versions = [
        version(number, stage, name=name)
        for name in challenger_aucs
        for number, stage in stages.items()
    ]
    metrics = [(f"{name}-2", "roc_auc", 0.6, at()) for name in challenger_aucs]
    metrics += [
        (f"{name}-3", "roc_auc", auc, at())
        for name, auc in challenger_aucs.items()
        if auc
    ]
    registry = ModelRegistry(spark, str(tmp_path))
    gate_latest_versions(
        registry.open(
            make_df(spark, versions, MODEL_VERSIONS_SCHEMA),
            make_df(spark, metrics, RUN_METRICS_SCHEMA),
        )
    )
    stored = registry.versions.read().orderBy("version").collect()
    assert {
        name: [row.stage for row in stored if row.model_name == name]
        for name in challenger_aucs
    } == {
        "tie": ["Archived", "Archived", "Production"],
        "worse": ["Production", "Production", "Staging"],
        "unrated": ["Production", "Production", "Staging"],
    }


def test_reload_schedule_matches_simulated_five_minute_polling(spark):
    rng = random.Random(2)
    versions, requests, expected = [], [], []
    for name in map(str, range(150)):
        stages = {number: rng.choice(["Production", "Staging"]) for number in range(5)}
        loadable = {number for number in stages if rng.random() < 0.6}
        versions += [
            version(number, stages[number], STUMP if number in loadable else None, name)
            for number in stages
        ]
        model_requests = [
            (
                len(requests) + i,
                at(150 * rng.randrange(9)),
                name,
                rng.randrange(5),
                stage,
            )
            for i, stage in enumerate(
                rng.choices(["Production", "Archived", "Staging"], k=7)
            )
        ]
        requests += model_requests
        pending = sorted(model_requests, key=lambda request: (request[1], request[0]))
        loaded_version = -1
        for poll_time in (None, *(at(300 * step) for step in range(6))):
            while poll_time and pending and pending[0][1] <= poll_time:
                *_, number, stage = pending.pop(0)
                stages = (
                    dict.fromkeys(stages, "Archived")
                    if stage == "Production"
                    else stages
                ) | {number: stage}
            latest_production = max(
                (number for number in stages if stages[number] == "Production"),
                default=-1,
            )
            if latest_production > loaded_version and latest_production in loadable:
                loaded_version = latest_production
                expected.append(
                    (
                        name,
                        (
                            int(poll_time.timestamp()) * 10**6
                            if poll_time
                            else promotion.STARTUP_MICROS
                        ),
                        loaded_version,
                    )
                )

    schedule_df = promotion.build_reload_schedule(
        make_df(spark, versions, MODEL_VERSIONS_SCHEMA),
        make_df(spark, requests, STAGE_REQUESTS_SCHEMA),
    )
    assert sorted(schedule_df.collect()) == sorted(expected)


def test_arm_assignment_depends_only_on_request_id_and_challenger_presence(spark):
    def assign_arms(request_ids: range, *versions: tuple) -> dict[int, str]:
        requests_df = make_df(
            spark,
            [(request_id, f"S{len(request_ids)}") for request_id in request_ids],
            "request_id bigint, symbol string",
        )
        routed_df = scoring.route_traffic(
            requests_df, make_df(spark, versions, MODEL_VERSIONS_SCHEMA)
        )
        return {
            request_id: row["arm"]
            for request_id, row in collect_by_key(routed_df, "request_id").items()
        }

    champion = version(1, "Production")
    challenger = version(2, "Staging")
    assert (
        assign_arms(range(50), champion, challenger).items()
        <= assign_arms(range(99, -1, -1), champion, challenger).items()
    )
    assert set(assign_arms(range(50), champion).values()) == {"champion"}
