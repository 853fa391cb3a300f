from collections import Counter, defaultdict

import numpy as np
import pytest

from rollbook.models import admit_yield, peer_groups, program_codes, visa_effect
from rollbook.storage import Outputs
from tests.builders import write_tables
from tests.by_hand import read_exported_csv
from tests.comparing import assert_rows_equal, read_table_rows


@pytest.fixture
def large(data_root):
    return str(data_root / "sf0.1")


def area_under_roc(scores, labels):
    score_diffs = np.subtract.outer(scores[labels], scores[~labels])
    return np.mean((score_diffs > 0) + (score_diffs == 0) / 2)


def test_yield_model_beats_aid_baseline_on_holdout_year(spark, large, tmp_path):
    applications = {
        row["row_id"]: row for row in read_table_rows(large, "applications")
    }
    predictions = admit_yield.admit_yield_model(spark, large, str(tmp_path)).collect()
    samples = [(row.probability, applications[row.row_id]) for row in predictions]
    labeled_samples = [
        (p, a["aid_offered"] or 0, a["enrollment_flag"])
        for p, a in samples
        if a["enrollment_flag"] in ("Y", "N")
    ]
    probabilities, aid, flags = map(np.array, zip(*labeled_samples))
    assert (
        area_under_roc(probabilities, flags == "Y")
        > area_under_roc(aid, flags == "Y") + 0.03
    )
    assert abs(probabilities.mean() - np.mean(flags == "Y")) < 0.03
    [metrics] = read_exported_csv(Outputs(spark, str(tmp_path), ""), "quality")
    assert float(metrics["auc"]) == pytest.approx(
        area_under_roc(probabilities, flags == "Y"), abs=0.005
    )


def test_yield_model_does_not_leak_labels_from_scored_year(spark, run, rough, tmp_path):
    rows = read_table_rows(rough, "applications")
    masked_rows = [
        {**row, "enrollment_flag": None} if row["reporting_year"] == 2526 else row
        for row in rows
    ]
    predictions = admit_yield.admit_yield_model(
        spark, write_tables(rough, tmp_path, applications=masked_rows)
    ).collect()
    assert predictions and all(0 <= row.probability <= 1 for row in predictions)
    assert_rows_equal(run(admit_yield.admit_yield_model)[0], predictions)


def test_yield_model_predicts_even_odds_without_training_data(spark, rough, tmp_path):
    offer = {"row_id": 1, "student_id": 7, "reporting_year": 2526, "offer_flag": 1}
    tables_dir = write_tables(rough, tmp_path, applications=[offer])
    assert_rows_equal(admit_yield.admit_yield_model(spark, tables_dir), [(7, 1, 0.5)])


def test_visa_coefficients_minimize_penalized_loss(spark, rough):
    deferred_ids = {
        r["student_id"]
        for r in read_table_rows(rough, "rosters")
        if r["list_name"].endswith("deferrals")
    }
    samples = {}
    for row in sorted(
        read_table_rows(rough, "applications"), key=lambda row: -row["row_id"]
    ):
        visa = row["visa_status"]
        if (
            row["offer_flag"] == 1
            and row["residency"] == "International"
            and visa in visa_effect.VISA_STATUSES
        ):
            samples[row["student_id"]] = [
                1,
                visa == "Pending",
                visa == "Refused",
                row["career"] == "GRAD",
            ]
    samples.pop(None, None)
    features = np.array(list(samples.values()))
    labels = np.array([student in deferred_ids for student in samples])
    _, n_cases, n_deferred, odds_ratios = zip(
        *visa_effect.deferral_visa_effect(spark, rough).collect()
    )
    assert (list(n_cases), list(n_deferred)) == (
        list(features.sum(0)),
        list(labels @ features),
    )
    weights = np.log(odds_ratios)
    gradient = features.T @ (1 / (1 + np.exp(-features @ weights)) - labels) + weights
    assert np.abs(gradient).max() < 1e-8


def test_visa_fit_converges_with_large_counts_and_perfect_separation():
    weights = visa_effect.fit_ridge_logistic(
        np.array([[1, 0], [1, 1]]), np.array([1e11, 1e9]), np.array([1e9, 1e9])
    )
    assert np.exp(weights[0]) == pytest.approx(1 / 99) and 15 < weights[1] < 30


@pytest.mark.parametrize("tables", ["medium", "rough"])
def test_peer_clusters_are_compact_and_stable(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    points = {}
    for row in read_table_rows(tables_dir, "institution_panel"):
        measures = (
            "students_ft",
            "students_pt",
            "graduate_total",
            "employees_ft",
            "employees_pt",
        )
        students_ft, students_pt, graduate, staff_ft, staff_pt = counts = [
            row[f"{name}_2024"] for name in measures
        ]
        if None not in counts and min(counts) >= 0 and students_ft + students_pt:
            fte = students_ft + students_pt / 3
            headcount = students_ft + students_pt
            points[row["unit_id"]] = [
                np.log(fte),
                students_pt / headcount,
                graduate / headcount,
                (staff_ft + staff_pt / 3) / fte,
            ]
    unit_ids, _, groups, distances = zip(
        *sorted(peer_groups.peer_institution_groups(spark, tables_dir).collect())
    )
    assert list(unit_ids) == sorted(points)
    assert list(dict.fromkeys(groups)) == [1, 2, 3, 4, 5, 6]
    features, labels = (
        np.array([points[unit_id] for unit_id in unit_ids]),
        np.array(groups) - 1,
    )
    features = (features - features.mean(0)) / features.std(0)
    centroid_distances = np.array(
        [
            np.linalg.norm(features - features[labels == n].mean(0), axis=1)
            for n in range(6)
        ]
    )
    assert np.allclose(distances, np.choose(labels, centroid_distances))
    assert np.mean(centroid_distances.argmin(0) == labels) >= 0.97
    assert np.square(distances).sum() <= np.square(features).sum() / 2


def test_six_distinct_points_produce_six_clusters(spark, rough, tmp_path):
    sizes = [1000] * 200 + [1001, 1002, 1010, 2000, 10**9]
    zero_counts = {
        f"{name}_2024": 0
        for name in ("students_pt", "graduate_total", "employees_ft", "employees_pt")
    }
    panel = [
        {"unit_id": n, "institution_name": "", "students_ft_2024": size, **zero_counts}
        for n, size in enumerate(sizes)
    ]
    groups_df = peer_groups.peer_institution_groups(
        spark, write_tables(rough, tmp_path, institution_panel=panel)
    )
    assert groups_df.select("peer_group").distinct().count() == 6


def test_predicted_codes_meet_accuracy_threshold(spark, large, tmp_path):
    degrees = {row["row_id"]: row for row in read_table_rows(large, "completions")}
    code_counts = defaultdict(Counter)
    for row in degrees.values():
        if None not in (row["program_title"], row["cip_code"], row["major"]):
            code_counts[row["major"]][row["cip_code"]] += 1
    predictions = program_codes.program_code_best_guess(
        spark, large, str(tmp_path)
    ).collect()
    samples = [
        (row.guessed_code, code_counts.get(degrees[row.row_id]["major"]))
        for row in predictions
    ]
    assert (
        np.mean(
            [counts[code] == max(counts.values()) for code, counts in samples if counts]
        )
        >= 0.95
    )
    [metrics] = read_exported_csv(Outputs(spark, str(tmp_path), ""), "accuracy")
    assert float(metrics["accuracy"]) > 0.9


def test_every_title_gets_a_prediction(table):
    training_df = table(
        "title string, cip_code string, n long",
        ("ecology", "26", 3),
        ("urban history", "54", 2),
    )
    titles_df = table("title string", ("histroy, urban",), ("zzz",), ("",))
    predictions = {
        row.title: row[1:]
        for row in program_codes.predict_codes(titles_df, training_df).collect()
    }
    assert (
        predictions["histroy, urban"][0] == "54"
        and 0.5 < predictions["histroy, urban"][1] <= 1
    )
    assert predictions["zzz"] == predictions[""] == ("26", 0)
