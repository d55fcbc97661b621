"""The shared work folder comes from the session's checkpoint setting."""

from __future__ import annotations

from ledgerline.session import checkpoint_root, scratch_dir


def test_scratch_folders_live_under_the_checkpoint_folder_and_are_unique(spark):
    root = checkpoint_root(spark)
    a, b = scratch_dir(spark, "job"), scratch_dir(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)
    assert spark.sparkContext.getCheckpointDir().rstrip("/") == root
