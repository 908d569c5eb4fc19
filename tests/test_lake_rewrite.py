"""Tests for overwriting lake files in bulk. All file contents are synthetic test data."""

import uuid
from pathlib import Path
from unittest import mock

import pytest

from changelake.session import create_local_df
from changelake.sources.files import Folder
from changelake.sources.lake import FolderLake, overwrite_objects
from tests.support import rows, settings


@pytest.fixture
def remote_dir(spark, tmp_path):
    """Mount ``tmp_path`` at a ViewFS URI that only Hadoop can resolve."""
    mount_table = f"store{uuid.uuid4().hex}"
    with settings(
        spark, {f"fs.viewfs.mounttable.{mount_table}.link./lake": tmp_path.as_uri()}
    ):
        yield f"viewfs://{mount_table}/lake"


def contents(count: int, text: str) -> list[tuple[str, str]]:
    return sorted(
        (f"raw/users/dt=2026-04-0{n % 2 + 1}/120000_{n:06d}.jsonl", f"{text} {n}\n")
        for n in range(count)
    )


def store(spark, lake_dir: str, files: list[tuple[str, str]]) -> None:
    overwrite_objects(
        create_local_df(spark, files, "object_name string, content string").coalesce(1),
        lake_dir,
    )


def read_lake_objects(spark, lake_dir: Path) -> list[tuple[str, str]]:
    return rows(
        FolderLake(spark, str(lake_dir)).all_objects(), "object_name", "content"
    )


def test_jvm_calls_per_additional_file_are_bounded(spark, tmp_path):
    client = spark.sparkContext._gateway._gateway_client

    def count_jvm_calls(file_count: int) -> int:
        with mock.patch.object(
            client, "send_command", wraps=client.send_command
        ) as send_command_spy:
            store(spark, str(tmp_path), contents(file_count, "new"))
        # Exclude Py4J memory commands ("m"), which release JVM objects whenever Python garbage-collects their proxies.
        return sum(
            not call.args[0].startswith("m\n")
            for call in send_command_spy.call_args_list
        )

    small_batch_calls = count_jvm_calls(2)
    large_batch_calls = count_jvm_calls(42)
    assert read_lake_objects(spark, tmp_path) == contents(42, "new")
    assert (large_batch_calls - small_batch_calls) / 40 <= 5


def test_files_from_one_input_partition_are_written_by_multiple_tasks(
    spark, remote_dir, monkeypatch
):
    staged_files, original_glob = [], Folder.glob

    def glob_spy(folder: Folder, pattern: str) -> list[str]:
        staged_files.extend(matches := original_glob(folder, pattern))
        return matches

    monkeypatch.setattr(Folder, "glob", glob_spy)
    store(spark, remote_dir, contents(20, "new"))
    task_ids = {Path(staged_file).name.split("-")[1] for staged_file in staged_files}
    assert len(task_ids) >= min(2, spark.sparkContext.defaultParallelism)


@pytest.mark.parametrize("remote", [False, True])
def test_overwrite_replaces_only_target_files_and_cleans_up_staged_files(
    spark, tmp_path, remote_dir, remote
):
    old_files = contents(12, "old, and longer than the new")
    new_files = contents(9, "n\u00e9w\r\n\n")
    store(spark, remote_dir, old_files)
    original_modes = {file: file.stat().st_mode for file in tmp_path.rglob("*.jsonl")}
    for files in (new_files, []):
        store(spark, remote_dir if remote else str(tmp_path), files)
    assert read_lake_objects(spark, tmp_path) == sorted(
        (dict(old_files) | dict(new_files)).items()
    )
    assert {
        file: file.stat().st_mode for file in tmp_path.rglob("*.jsonl")
    } == original_modes
    assert not list((tmp_path / "_rewriting").iterdir())


def test_failed_overwrite_raises_and_preserves_original_content(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.write_marker("kept.json", {"version": 1})
    with pytest.raises(Exception, match="lost-draft"):
        folder.overwrite("kept.json", "lost-draft")
    assert folder.read_marker("kept.json") == {"version": 1}
