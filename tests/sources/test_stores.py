import pytest

from ebbline.sources import files
from ebbline.sources.run_store import RunStore
from ebbline.sources.tables import create_small_df, write_predictions
from tests.support import collect_sorted_rows


def pairs(spark, *rows):
    return create_small_df(spark, rows, "id int, target int").coalesce(1)


def test_run_store_overwrites_per_report_and_starts_new_run_after_last(spark, tmp_path):
    path = str(tmp_path / "runs")
    assert RunStore(spark, path).read().isEmpty()
    RunStore(spark, path).save("model", {"stale": 1})
    RunStore(spark, path).save("model", {"cv": {"f1": [0.5]}, "voting": "soft"})
    assert RunStore(spark, path).save("check", {"ok": True}, last=True) == 1
    assert RunStore(spark, path).save("model", {"auc": None}) == 2
    assert collect_sorted_rows(RunStore(spark, path).read()) == [
        (1, "check", "ok", 1.0, None),
        (1, "model", "cv.f1.0", 0.5, None),
        (1, "model", "voting", None, "soft"),
        (2, "model", "auc", None, None),
    ]
    with pytest.raises(ValueError, match="report name"):
        RunStore(spark, path).save("../model", {})


def test_write_predictions_overwrites_previous_output(spark, tmp_path):
    write_predictions(pairs(spark, (1, 1)), str(tmp_path / "out"))
    write_predictions(pairs(spark, (2, 0)), str(tmp_path / "out"))
    assert [file.read_text() for file in tmp_path.glob("out/*.csv")] == [
        "id,target\n2,0\n"
    ]


def test_write_predictions_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="notes.txt"):
        write_predictions(pairs(spark, (1, 1)), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_fingerprint_changes_only_when_files_change(spark, tmp_path):
    (tmp_path / "a").write_text("one")
    original_fingerprint = files.compute_fingerprint(spark, str(tmp_path))
    assert original_fingerprint == files.compute_fingerprint(spark, str(tmp_path))
    (tmp_path / "a").write_text("other")
    assert original_fingerprint != files.compute_fingerprint(spark, str(tmp_path))
