"""Tests for directory listing."""

from __future__ import annotations

import threading

from quayload.sources.folders import list_names


def test_list_names_preserves_special_characters(spark, tmp_path):
    names = ["_commit=1", "a b", "a, b", "100%", "line\nbreak", "x#y?z"]
    for name in [*names, ".hidden"]:
        (tmp_path / name).touch()
    (tmp_path / "folder").mkdir()
    assert list_names(spark, str(tmp_path)) == sorted([*names, "folder"])
    assert list_names(spark, str(tmp_path / "folder")) == []
    assert list_names(spark, str(tmp_path / "absent")) == []


def test_jvm_call_count_does_not_grow_with_file_count(spark, tmp_path, monkeypatch):
    names = [f"{number:04d}" for number in range(500)]
    for name in names:
        (tmp_path / name).touch()
    client = spark.sparkContext._gateway._gateway_client
    calling_threads = []
    original_send_command = client.send_command

    def spy_send_command(*args, **kwargs):
        calling_threads.append(threading.current_thread())
        return original_send_command(*args, **kwargs)

    monkeypatch.setattr(client, "send_command", spy_send_command)
    assert list_names(spark, str(tmp_path)) == names
    assert 0 < calling_threads.count(threading.current_thread()) < 100
