"""Tests for batch and streaming file ingestion. All input files, including malformed ones, are synthetic."""

from __future__ import annotations

import hashlib
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from assayer.plans import files
from assayer.sources.filesystem import Folder
from assayer.sources.workspace import Workspace
from assayer.spec import LAB, Feature, FeatureSpec
from assayer.streaming import intake
from tests.support import collect_sorted_rows, run_sql

SPEC = FeatureSpec("id", (Feature("top_speed"), Feature("ph", spelling="pH")), "grade")
HEADER = ",".join(LAB.header_names.values())
ROW = "7.4,0.7,0,1.9,0.076,11,34,0.9978,3.51,0.56,9.4,5"


def write_files(folder: Path, contents: dict[str, str]) -> str:
    folder.mkdir(exist_ok=True)
    for name, content in contents.items():
        (folder / name).write_bytes(content.encode())
    return str(folder)


def list_file_names(folder: str) -> set[str]:
    return {path.name for path in Path(folder).iterdir()}


@pytest.fixture
def folders(tmp_path):
    return {
        "inbox": write_files(tmp_path / "inbox", {}),
        "processed": str(tmp_path / "processed"),
    }


def test_parses_each_file_using_its_own_header(spark, tmp_path, store):
    contents = {
        "plain.csv": "top speed,pH,grade\n1,2,3\n\n4,NA,5.5\n7\n",
        "a b+é[1]%20.txt": '\r\n"grade";extra;"pH";"top speed";pH\r\n"6";x;word;1e1;9;9\r\n',
        "lacking.csv": "top speed,ph,grade\n1,2,3",
        "header.csv": "top speed,pH,grade\n",
        "nothing.csv": "",
    }
    loaded = files.load_folder(
        spark, None, store, folder=write_files(tmp_path / "in", contents), spec=SPEC
    )
    assert collect_sorted_rows(loaded) == [
        ("a b+é[1]%20.txt", 1, 10, None, 6),
        ("plain.csv", 1, 1, 2, 3),
        ("plain.csv", 2, 4, None, None),
        ("plain.csv", 3, 7, None, None),
    ]
    rejected_files = collect_sorted_rows(
        Workspace(spark, None, store).table("refused_files"), "file_name", "reason"
    )
    assert rejected_files == [
        ("header.csv", "empty"),
        ("lacking.csv", "missing_columns"),
        ("nothing.csv", "empty"),
    ]


def test_loads_files_regardless_of_name_and_does_not_strip_bom(spark, tmp_path, store):
    names = [".c.csv", "_b.csv", "old.csv.gz", "x.csv._COPYING_", "{a}:*.csv"]
    content = "top speed,pH,grade\n1,2,3"
    folder = write_files(
        tmp_path / "in",
        dict.fromkeys(names, content) | {"marked.csv": "\ufeff" + content},
    )
    (tmp_path / "in" / "binary").write_bytes(b"\xff\xfe\x00\n\x80")
    assert collect_sorted_rows(
        files.load_folder(spark, None, store, folder=folder, spec=SPEC), "file_name"
    ) == list(zip(names))
    rejected_files = collect_sorted_rows(
        Workspace(spark, None, store).table("refused_files"),
        "file_name",
        "missing_columns",
    )
    assert rejected_files == [
        ("binary", ["grade", "pH", "top speed"]),
        ("marked.csv", ["top speed"]),
    ]


def test_reingests_same_file_name_only_when_content_changes(
    spark, tmp_path, store, folders
):
    for row_count in (1, 1, 2, 2):
        write_files(
            tmp_path / "inbox", {"samples-1.csv": HEADER + f"\n{ROW}" * row_count}
        )
        files.import_files(spark, None, store, folder=folders["inbox"])
        summary = intake.ingest_folder(spark, None, store, **folders)
    digest = hashlib.md5((HEADER + f"\n{ROW}" * 2).encode()).hexdigest()
    expected = [("samples-1.csv", 1), (f"samples-1.csv@{digest[:12]}", 2)]
    assert collect_sorted_rows(summary, "file_name", "row_count") == expected
    assert (
        collect_sorted_rows(
            Workspace(spark, None, store).table("dataset_versions"),
            "dataset_version",
            "row_count",
        )
        == expected
    )
    assert (
        not list_file_names(folders["inbox"])
        and len(list_file_names(folders["processed"])) == 4
    )


def test_missing_folder_raises_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no folder"):
        files.load_folder(spark, None, folder=str(tmp_path / "nowhere"))


def test_repeated_merge_overwrites_table(spark, small_dir, tmp_path, store):
    contents = {
        "samples-1.csv": f"{HEADER}\n{ROW}\n{ROW}\n-1",
        "samples-2.csv": "alcohol\n9",
        "other.csv": f"{HEADER}\n{ROW}",
    }
    for _ in range(2):
        summary = files.merge_folder(
            spark, small_dir, store, folder=write_files(tmp_path / "in", contents)
        )
    workspace = Workspace(spark, small_dir, store)
    assert collect_sorted_rows(summary)[0] == ("incoming", 3, 11, 1, 1, 2, True)
    assert (
        workspace.table("merged_samples").count()
        == workspace.table("lab_samples").count() + 3
    )
    assert collect_sorted_rows(workspace.table("unmerged_files"), "file_name") == [
        ("samples-2.csv",)
    ]
    assert workspace.table("retraining_requests").count() == 1


def test_files_are_ingested_once_and_archived(spark, tmp_path, store, folders):
    assert intake.ingest_folder(spark, None, store, **folders).isEmpty()
    initial_files = {
        "samples-[1]*.csv": f"{HEADER}\n{ROW}\n{ROW}",
        "samples-2 é.csv": "pH\n3",
        "samples-3.csv": "",
        "notes.txt": "x",
    }
    write_files(tmp_path / "inbox", initial_files)
    intake.ingest_folder(spark, None, store, **folders)
    write_files(
        tmp_path / "inbox",
        {"samples-4.csv": f"{HEADER}\n{ROW}", "samples-5.csv": f"{HEADER}\nword"},
    )
    summary = intake.ingest_folder(spark, None, store, **folders, files_per_batch=1)
    assert collect_sorted_rows(summary) == [
        ("samples-2 é.csv", 1, 0, 11),
        ("samples-4.csv", 1, 1, 0),
        ("samples-5.csv", 1, 0, 12),
        ("samples-[1]*.csv", 2, 2, 0),
    ]
    assert list_file_names(folders["inbox"]) == {"notes.txt"}
    assert len(list_file_names(folders["processed"])) == 5


@pytest.mark.parametrize(
    "stop", ["before publishing", "after publishing", "while archiving"]
)
def test_ingestion_resumes_after_failure(
    spark, tmp_path, store, folders, monkeypatch, stop
):
    write_files(
        tmp_path / "inbox", {f"samples-{i}.csv": f"{HEADER}\n{ROW}" for i in range(2)}
    )
    original_publish = Workspace.publish

    def inject_failure(*args, **kwargs):
        if stop == "after publishing":
            original_publish(*args, **kwargs)
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(
        (StreamingQueryException, OSError), match="stopped"
    ):
        patch.setattr(
            *(
                (Folder, "create")
                if stop == "while archiving"
                else (Workspace, "publish")
            ),
            inject_failure,
        )
        intake.ingest_folder(spark, None, store, **folders)
    summary = intake.ingest_folder(spark, None, store, **folders)
    assert collect_sorted_rows(summary, "row_count") == [(1,), (1,)]
    assert not list_file_names(folders["inbox"])


def test_only_drifted_files_trigger_retraining_requests(
    spark, small_dir, tmp_path, store, folders
):
    baseline = run_sql(
        "SELECT * FROM lab_samples WHERE dataset_id = 1", small_dir
    ).to_pandas()[LAB.measures]
    clean_baseline = (
        baseline.replace(float("inf"), None)
        .dropna()
        .drop_duplicates()
        .rename(columns=LAB.header_names)
    )
    contents = {
        "samples-same.csv": clean_baseline.to_csv(index=False),
        "samples-shifted.csv": clean_baseline.assign(
            alcohol=clean_baseline.alcohol + 2, pH="word"
        ).to_csv(index=False, sep=";"),
        "samples-empty.csv": "",
    }
    write_files(tmp_path / "inbox", contents)
    results = intake.intake_folder(spark, small_dir, store, **folders)
    assert collect_sorted_rows(results.drop("psi")) == [
        ("samples-empty.csv", 0, False, 0, 0, False),
        ("samples-same.csv", len(clean_baseline), True, 12, 0, False),
        ("samples-shifted.csv", len(clean_baseline), True, 11, 1, True),
    ]
    workspace = Workspace(spark, small_dir, store)
    assert collect_sorted_rows(workspace.table("retraining_requests")) == [
        ("file samples-shifted.csv", "drift")
    ]
    assert workspace.table("data_drift_events").count() == 12 + 11 + 3
