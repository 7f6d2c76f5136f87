"""Where jobs write: under the session's shared checkpoint folder."""

from __future__ import annotations

from sirengrid.workspace import checkpoint_root, output_root, table_path


def test_outputs_live_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir")
    assert output_root(spark, "/data/a").startswith(root.rstrip("/") + "/")


def test_inputs_get_separate_folders_and_explicit_folders_win(spark):
    assert output_root(spark, "/data/a") != output_root(spark, "/data/b")
    assert output_root(spark, "/data/a") == output_root(spark, "/data/a/")
    assert table_path(spark, "/data/a", "frame", "/elsewhere/out/") == "/elsewhere/out/frame"


def test_paths_with_a_scheme_do_not_depend_on_the_working_directory(spark, monkeypatch, scratch_dir):
    before = output_root(spark, "hdfs://store/exports")
    monkeypatch.chdir(scratch_dir)
    assert output_root(spark, "hdfs://store/exports") == before
