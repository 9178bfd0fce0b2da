"""Whole workflows: what they write and return, against plain pandas and the single jobs."""

from __future__ import annotations

import os

import numpy as np
import pytest

from gradewise.operators import regression as reg
from gradewise.plans import model_jobs, request_jobs, request_sql, student_jobs
from gradewise.sources import csv as csv_io
from gradewise.sources.uploads import UPLOAD_COLUMNS
from tests.helpers import bag, duck


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


REPORTS = {
    "missing_values": student_jobs.missing_report, "duplicates": student_jobs.duplicate_report,
    "label_orientation": student_jobs.label_orientation_report, "outliers": student_jobs.outlier_report,
    "outlier_removal": student_jobs.removal_summary, "grade_distribution": student_jobs.grade_distribution,
    "grade_imbalance": student_jobs.grade_imbalance, "grade_correlations": student_jobs.rank_grade_correlations,
    "describe": student_jobs.describe_features,
}


def test_preparation_writes_every_report_and_table(spark, folder, scratch):
    z = student_jobs.prepare_student_data(spark, folder, scratch)
    assert sorted(os.listdir(f"{scratch}/reports")) == sorted(REPORTS)
    for name, job in REPORTS.items():
        expected = job(spark, folder)
        assert bag(csv_io.read_csv(spark, f"{scratch}/reports/{name}", expected.schema).collect()) == bag(expected.collect()), name
    t = student_jobs.trim_outliers_exact(spark, folder)
    assert bag(csv_io.read_csv(spark, f"{scratch}/student_clean", t.schema).collect()) == bag(t.collect())
    assert bag(z.select(t.columns).collect()) == bag(t.collect())


def test_prepared_tables_take_less_room_than_their_text(spark, folder, scratch):
    z = student_jobs.prepare_student_data(spark, folder, f"{scratch}/prepared")
    csv_io.write_csv(z, f"{scratch}/text")
    size = lambda path: sum(os.path.getsize(f"{path}/{name}") for name in os.listdir(path))
    tables = [f"{scratch}/prepared/{name}" for name in ("student_clean", "student_clean_zscore")]
    assert sum(map(size, tables)) < 0.8 * size(f"{scratch}/text")
    assert bag(csv_io.read_csv(spark, f"{scratch}/text", z.schema).collect()) == bag(z.collect())


def prepared_plainly(rows):
    """Distinct, complete, oriented, trimmed and z-scored rows of a pandas table."""
    rows = rows.drop_duplicates().dropna()
    rows["FinalGrade_Goc"] = rows["FinalGrade"]
    if rows["ExamScore"].corr(rows["FinalGrade"]) < -0.5:
        rows["FinalGrade"] = 3 - rows["FinalGrade"]
    for c in UPLOAD_COLUMNS[:-1]:
        q1, q3 = np.quantile(rows[c], [0.25, 0.75], method="inverted_cdf")
        rows = rows[rows[c].between(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))]
    names = list(rows.columns)
    for c in names:
        rows = rows.assign(**{c + "_z": (rows[c] - rows[c].mean()) / (rows[c].std() or 1)})
    return rows


def test_uploaded_files_are_prepared_like_a_plain_table(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.01")
    got = request_jobs.prepare_uploaded_results(spark, folder, scratch)
    lines = duck(folder).execute(request_sql.INGEST_UPLOADS_SQL).df()
    expected = prepared_plainly(lines[~lines["malformed"].astype(bool)][list(UPLOAD_COLUMNS)].copy())
    assert got.columns == list(expected.columns) and len(expected) > 100
    assert bag(got.collect(), 5) == bag(expected.itertuples(index=False, name=None), 5)


def test_balanced_models_weigh_bands_alike(spark, folder, scratch):
    errors = model_jobs.train_balanced_grade_models(spark, folder, scratch).toPandas()
    plain = model_jobs.train_grade_models(spark, folder).toPandas().set_index("run")
    assert (errors.groupby("run")["n_test"].sum() == plain["n_test"]).all()
    mean_square = (errors["rmse_plain"] ** 2 * errors["n_test"]).groupby(errors["run"]).sum() / plain["n_test"]
    assert np.allclose(np.sqrt(mean_square), plain["rmse"])

    # Run 3 again, with the weights written out row by row.
    z = student_jobs.prepare(spark, folder).zscored_measures().withColumn("train", reg.is_train(3 * 42, "RecordId")).toPandas()
    train, test = z[z["train"]], z[~z["train"]]
    x, y = train[list(model_jobs.FEATURES)].to_numpy(), train["FinalGrade"].to_numpy(float)
    sizes = train["FinalGrade"].value_counts()
    weight = len(train) / (len(sizes) * train["FinalGrade"].map(sizes).to_numpy())
    mean_x, mean_y = np.average(x, axis=0, weights=weight), np.average(y, weights=weight)
    spread = (x - mean_x).T @ ((x - mean_x) * weight[:, None]) / weight.sum()
    shared = (x - mean_x).T @ ((y - mean_y) * weight) / weight.sum()
    std = np.sqrt(np.average((y - mean_y) ** 2, weights=weight))
    slopes = np.linalg.solve(spread + 0.01 / std * np.diag(np.diag(spread)), shared)
    model = spark.read.parquet(scratch).where("run = 3").first()
    assert np.allclose(model["coefficients"], slopes) and np.isclose(model["intercept"], mean_y - mean_x @ slopes)
    guess = test[list(model_jobs.FEATURES)].to_numpy() @ slopes + mean_y - mean_x @ slopes
    for row in errors[errors["run"] == 3].itertuples():
        band = (test["FinalGrade"] == row.FinalGrade).to_numpy()
        assert row.n_test == band.sum()
        assert np.isclose(row.rmse_weighted, np.sqrt(np.mean((guess[band] - row.FinalGrade) ** 2)))
        assert row.hits_weighted == np.count_nonzero(np.floor(np.clip(guess[band], 0, 3) + 0.5) == row.FinalGrade)
